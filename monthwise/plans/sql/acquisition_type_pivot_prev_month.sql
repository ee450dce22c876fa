-- Previous calendar month's account label rate, count and sums by acquisition type.
WITH cur AS (SELECT DISTINCT nro_documento_hash, numperiodo FROM e WHERE nro_documento_hash IS NOT NULL),
prev AS (
  SELECT nro_documento_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    AVG(CASE WHEN tipo_adq = 'tipo1' THEN target END) AS tipo1_cliente_target_mean_30d,
    SUM(CASE WHEN tipo_adq = 'tipo1' THEN 1 END) AS tipo1_nro_contratos_30d,
    SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_total END) AS tipo1_trafico_app_total_30d,
    SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_tasa END) AS tipo1_trafico_app_tasa_30d,
    SUM(CASE WHEN tipo_adq = 'tipo1' THEN mins_flujo_total END) AS tipo1_mins_flujo_total_30d,
    AVG(CASE WHEN tipo_adq = 'tipo2' THEN target END) AS tipo2_cliente_target_mean_30d,
    SUM(CASE WHEN tipo_adq = 'tipo2' THEN 1 END) AS tipo2_nro_contratos_30d,
    SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_total END) AS tipo2_trafico_app_total_30d,
    SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_tasa END) AS tipo2_trafico_app_tasa_30d,
    SUM(CASE WHEN tipo_adq = 'tipo2' THEN mins_flujo_total END) AS tipo2_mins_flujo_total_30d
  FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
)
SELECT cur.nro_documento_hash, cur.numperiodo,
  tipo1_cliente_target_mean_30d, tipo1_nro_contratos_30d, tipo1_trafico_app_total_30d, tipo1_trafico_app_tasa_30d,
  tipo1_mins_flujo_total_30d, tipo2_cliente_target_mean_30d, tipo2_nro_contratos_30d, tipo2_trafico_app_total_30d,
  tipo2_trafico_app_tasa_30d, tipo2_mins_flujo_total_30d
FROM cur LEFT JOIN prev ON prev.nro_documento_hash = cur.nro_documento_hash AND prev.numperiodo = cur.numperiodo
