-- Account line count now and last month, the change, and last month's label rate, per subscriber row.
WITH r AS (
  SELECT s.nro_telefono_hash, s.numperiodo, s.nro_documento_hash, t.target
  FROM suscriptora s LEFT JOIN target_mes t ON t.nro_telefono_hash = s.nro_telefono_hash AND t.periodo = s.numperiodo
),
acc AS (
  SELECT nro_documento_hash, numperiodo, COUNT(*) AS n, AVG(target) AS rate
  FROM r WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
),
prev AS (
  SELECT nro_documento_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    n, rate FROM acc
)
SELECT r.nro_telefono_hash, r.numperiodo, r.nro_documento_hash, a.n AS lines_now, p.n AS lines_prev,
  a.n - p.n AS lines_change, p.rate AS prev_label_rate
FROM r
LEFT JOIN acc a ON a.nro_documento_hash = r.nro_documento_hash AND a.numperiodo = r.numperiodo
LEFT JOIN prev p ON p.nro_documento_hash = r.nro_documento_hash AND p.numperiodo = r.numperiodo
