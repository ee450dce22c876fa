-- Previous calendar month's account label rate, line count and sums, by shifting the month forward.
WITH cur AS (SELECT DISTINCT nro_documento_hash, numperiodo FROM e WHERE nro_documento_hash IS NOT NULL),
prev AS (
  SELECT nro_documento_hash,
    CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    AVG(target) AS cliente_target_mean_30d, COUNT(*) AS nro_contratos_30d,
    SUM(trafico_app_total) AS total_trafico_app_total_30d, SUM(trafico_app_tasa) AS total_trafico_app_tasa_30d,
    SUM(trafico_app_8) AS total_trafico_app_8_30d, SUM(vchpenalidad) AS total_vchpenalidad_30d
  FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
)
SELECT cur.nro_documento_hash, cur.numperiodo, cliente_target_mean_30d, nro_contratos_30d,
  total_trafico_app_total_30d, total_trafico_app_tasa_30d, total_trafico_app_8_30d, total_vchpenalidad_30d
FROM cur LEFT JOIN prev ON prev.nro_documento_hash = cur.nro_documento_hash AND prev.numperiodo = cur.numperiodo
