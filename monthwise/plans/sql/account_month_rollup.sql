-- Account line count, sums and extremes per month over the enriched rows.
SELECT nro_documento_hash, numperiodo, COUNT(*) AS nro_contratos_atual,
  SUM(trafico_app_total) AS total_trafico_app_total_atual, SUM(trafico_app_tasa) AS total_trafico_app_tasa_atual,
  SUM(trafico_app_8) AS total_trafico_app_8_atual, CAST(SUM(nro_grupos) AS BIGINT) AS nro_grupos_documento_atual,
  SUM(vchpenalidad) AS total_vchpenalidad_atual, MAX(dias_lanzamento) AS max_dias_lanzamento_celular_atual,
  MIN(dias_lanzamento) AS min_dias_lanzamento_celular_atual, MAX(vchpenalidad) AS max_vchpenalidad_atual,
  MIN(vchpenalidad) AS min_vchpenalidad_atual
FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
