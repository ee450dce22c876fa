-- Account line counts and traffic sums split by acquisition type.
SELECT nro_documento_hash, numperiodo,
  SUM(CASE WHEN tipo_adq = 'tipo1' THEN 1 END) AS tipo1_nro_contratos,
  SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_total END) AS tipo1_trafico_app_total,
  SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_tasa END) AS tipo1_trafico_app_tasa,
  SUM(CASE WHEN tipo_adq = 'tipo1' THEN mins_flujo_total END) AS tipo1_mins_flujo_total,
  SUM(CASE WHEN tipo_adq = 'tipo2' THEN 1 END) AS tipo2_nro_contratos,
  SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_total END) AS tipo2_trafico_app_total,
  SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_tasa END) AS tipo2_trafico_app_tasa,
  SUM(CASE WHEN tipo_adq = 'tipo2' THEN mins_flujo_total END) AS tipo2_mins_flujo_total
FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
