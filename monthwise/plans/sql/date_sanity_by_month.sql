-- Per month: subscriber rows with missing, future or placeholder start dates.
SELECT numperiodo, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE fecactivacioncontrato IS NULL) AS null_contract_date,
  COUNT(*) FILTER (WHERE fecactivacioncontrato > last_day(make_date(numperiodo // 100, numperiodo % 100, 1))) AS contract_after_month_end,
  COUNT(*) FILTER (WHERE fecingresocliente IS NULL) AS null_customer_date,
  COUNT(*) FILTER (WHERE fecingresocliente < DATE '1950-01-01') AS customer_start_before_1950
FROM suscriptora GROUP BY numperiodo
