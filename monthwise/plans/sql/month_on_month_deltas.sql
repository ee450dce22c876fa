-- Month-on-month changes of account size, app-8 traffic, account penalty and own penalty per enriched row.
WITH acc AS (
  SELECT nro_documento_hash, numperiodo, COUNT(*) AS n, SUM(trafico_app_8) AS app8, SUM(vchpenalidad) AS pen
  FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
),
acc_prev AS (
  SELECT nro_documento_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    n, app8, pen FROM acc
),
line_prev AS (
  SELECT nro_telefono_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    SUM(vchpenalidad) AS pen FROM e GROUP BY nro_telefono_hash, numperiodo
)
SELECT e.nro_telefono_hash, e.numperiodo, e.nro_documento_hash, e.vchpenalidad,
  a.n - p.n AS diff_nro_contratos_atual_30d, a.app8 - p.app8 AS diff_total_trafico_app_8_atual_30d,
  a.pen - p.pen AS diff_total_vchpenalidad_atual_30d, e.vchpenalidad - l.pen AS diff_vchpenalidad_atual_30d
FROM e
LEFT JOIN acc a ON a.nro_documento_hash = e.nro_documento_hash AND a.numperiodo = e.numperiodo
LEFT JOIN acc_prev p ON p.nro_documento_hash = e.nro_documento_hash AND p.numperiodo = e.numperiodo
LEFT JOIN line_prev l ON l.nro_telefono_hash = e.nro_telefono_hash AND l.numperiodo = e.numperiodo
