-- The feature table: enriched rows with line lags, account roll-ups, previous-month account values,
-- acquisition-type pivots and deltas, each lag taken by shifting the aggregate's month forward and joining.
WITH acc AS (
  SELECT nro_documento_hash, numperiodo, COUNT(*) AS nro_contratos_atual,
    SUM(trafico_app_total) AS total_trafico_app_total_atual, SUM(trafico_app_tasa) AS total_trafico_app_tasa_atual,
    SUM(trafico_app_8) AS total_trafico_app_8_atual, CAST(SUM(nro_grupos) AS BIGINT) AS nro_grupos_documento_atual,
    SUM(vchpenalidad) AS total_vchpenalidad_atual, MAX(dias_lanzamento) AS max_dias_lanzamento_celular_atual,
    MIN(dias_lanzamento) AS min_dias_lanzamento_celular_atual, MAX(vchpenalidad) AS max_vchpenalidad_atual,
    MIN(vchpenalidad) AS min_vchpenalidad_atual, AVG(target) AS target_mean,
    SUM(CASE WHEN tipo_adq = 'tipo1' THEN 1 END) AS tipo1_nro_contratos, SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_total END) AS tipo1_trafico_app_total, SUM(CASE WHEN tipo_adq = 'tipo1' THEN trafico_app_tasa END) AS tipo1_trafico_app_tasa, SUM(CASE WHEN tipo_adq = 'tipo1' THEN mins_flujo_total END) AS tipo1_mins_flujo_total, AVG(CASE WHEN tipo_adq = 'tipo1' THEN target END) AS tipo1_target_mean, SUM(CASE WHEN tipo_adq = 'tipo2' THEN 1 END) AS tipo2_nro_contratos, SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_total END) AS tipo2_trafico_app_total, SUM(CASE WHEN tipo_adq = 'tipo2' THEN trafico_app_tasa END) AS tipo2_trafico_app_tasa, SUM(CASE WHEN tipo_adq = 'tipo2' THEN mins_flujo_total END) AS tipo2_mins_flujo_total, AVG(CASE WHEN tipo_adq = 'tipo2' THEN target END) AS tipo2_target_mean
  FROM e WHERE nro_documento_hash IS NOT NULL GROUP BY nro_documento_hash, numperiodo
),
acc_prev AS (SELECT * REPLACE (CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo) FROM acc),
line AS (SELECT nro_telefono_hash, numperiodo, AVG(target) AS target_mean, SUM(vchpenalidad) AS pen FROM e GROUP BY nro_telefono_hash, numperiodo),
line_1 AS (SELECT nro_telefono_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo, target_mean, pen FROM line),
line_2 AS (SELECT nro_telefono_hash, CASE WHEN numperiodo % 100 >= 11 THEN numperiodo + 90 ELSE numperiodo + 2 END AS numperiodo, target_mean FROM line)
SELECT e.nro_telefono_hash, e.numperiodo, e.nro_documento_hash, e.target,
  e.tipo_adq, e.departamento, e.plan_tarifa, e.cargo_fijo, e.dias_activo_cliente, e.dias_activo_contrato,
  e.nro_servicios, e.tipo_convergencia, e.vchpenalidad, strftime(e.fec_fin_adenda, '%Y-%m-%d') AS fec_fin_adenda,
  e.nro_grupos, e.scorecat, e.roaming_count_m1, e.gigas_total_m1, e.minutos_total_m1,
  strftime(e.lanzamiento, '%Y-%m-%d') AS lanzamiento, e.marca, e.modelo, e.dias_lanzamento,
  e.trafico_app_1, e.trafico_app_2, e.trafico_app_3, e.trafico_app_4, e.trafico_app_5, e.trafico_app_6, e.trafico_app_7, e.trafico_app_8, e.trafico_app_9, e.trafico_total, e.mins_flujo_1,
  e.trafico_app_total, e.mins_flujo_total, e.trafico_app_tasa, e.trafico_app_8_tasa, e.nro_traficos_ceros,
  l1.target_mean AS telefone_ultimo_evento_30d, l1.pen AS vchpenalidad_30d, l2.target_mean AS telefone_ultimo_evento_60d,
  a.nro_contratos_atual, a.total_trafico_app_total_atual, a.total_trafico_app_tasa_atual, a.total_trafico_app_8_atual,
  a.nro_grupos_documento_atual, a.total_vchpenalidad_atual, a.max_dias_lanzamento_celular_atual,
  a.min_dias_lanzamento_celular_atual, a.max_vchpenalidad_atual, a.min_vchpenalidad_atual,
  p.target_mean AS cliente_target_mean_30d, p.nro_contratos_atual AS nro_contratos_30d,
  p.total_trafico_app_total_atual AS total_trafico_app_total_30d, p.total_trafico_app_tasa_atual AS total_trafico_app_tasa_30d,
  p.total_trafico_app_8_atual AS total_trafico_app_8_30d, p.total_vchpenalidad_atual AS total_vchpenalidad_30d,
  a.tipo1_nro_contratos, a.tipo1_trafico_app_total, a.tipo1_trafico_app_tasa, a.tipo1_mins_flujo_total, a.tipo2_nro_contratos, a.tipo2_trafico_app_total, a.tipo2_trafico_app_tasa, a.tipo2_mins_flujo_total,
  p.tipo1_target_mean AS tipo1_cliente_target_mean_30d, p.tipo1_nro_contratos AS tipo1_nro_contratos_30d, p.tipo1_trafico_app_total AS tipo1_trafico_app_total_30d, p.tipo1_trafico_app_tasa AS tipo1_trafico_app_tasa_30d, p.tipo1_mins_flujo_total AS tipo1_mins_flujo_total_30d, p.tipo2_target_mean AS tipo2_cliente_target_mean_30d, p.tipo2_nro_contratos AS tipo2_nro_contratos_30d, p.tipo2_trafico_app_total AS tipo2_trafico_app_total_30d, p.tipo2_trafico_app_tasa AS tipo2_trafico_app_tasa_30d, p.tipo2_mins_flujo_total AS tipo2_mins_flujo_total_30d,
  a.nro_contratos_atual - p.nro_contratos_atual AS diff_nro_contratos_atual_30d,
  a.total_trafico_app_8_atual - p.total_trafico_app_8_atual AS diff_total_trafico_app_8_atual_30d,
  a.total_vchpenalidad_atual - p.total_vchpenalidad_atual AS diff_total_vchpenalidad_atual_30d,
  e.vchpenalidad - l1.pen AS diff_vchpenalidad_atual_30d
FROM e
LEFT JOIN acc a ON a.nro_documento_hash = e.nro_documento_hash AND a.numperiodo = e.numperiodo
LEFT JOIN acc_prev p ON p.nro_documento_hash = e.nro_documento_hash AND p.numperiodo = e.numperiodo
LEFT JOIN line_1 l1 ON l1.nro_telefono_hash = e.nro_telefono_hash AND l1.numperiodo = e.numperiodo
LEFT JOIN line_2 l2 ON l2.nro_telefono_hash = e.nro_telefono_hash AND l2.numperiodo = e.numperiodo
