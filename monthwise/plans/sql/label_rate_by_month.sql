-- Positive rate per month over distinct labelled rows.
SELECT periodo, COUNT(*) AS rows, COUNT(*) FILTER (WHERE target = 1) AS positives,
  COUNT(*) FILTER (WHERE target = 1) / COUNT(*) AS positive_rate
FROM (SELECT DISTINCT * FROM target_mes WHERE target IS NOT NULL) GROUP BY periodo
