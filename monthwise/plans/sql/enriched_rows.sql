-- Enriched subscriber rows: every subscriber row left-joined to its bundle, label, addenda,
-- profile summary, roaming summary, handset and traffic rows, without removing duplicates.
WITH tr AS (
  SELECT *,
    trafico_app_1 + trafico_app_2 + trafico_app_3 + trafico_app_4 + trafico_app_5
      + trafico_app_6 + trafico_app_7 + trafico_app_8 + trafico_app_9 AS trafico_app_total,
    mins_flujo_1 + mins_flujo_1 AS mins_flujo_total,
    (trafico_app_1 + trafico_app_2 + trafico_app_3 + trafico_app_4 + trafico_app_5
      + trafico_app_6 + trafico_app_7 + trafico_app_8 + trafico_app_9) / NULLIF(trafico_total, 0) AS trafico_app_tasa,
    trafico_app_8 / NULLIF(trafico_total, 0) AS trafico_app_8_tasa,
    (CASE WHEN trafico_app_1 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_2 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN trafico_app_3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_4 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN trafico_app_5 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_6 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN trafico_app_7 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_8 = 0 THEN 1 ELSE 0 END)
      + (CASE WHEN trafico_app_9 = 0 THEN 1 ELSE 0 END) AS nro_traficos_ceros
  FROM trafico
),
pf AS (
  SELECT nro_telefono_hash, periodo, CAST(SUM(len(string_split(grupo, '|'))) AS BIGINT) AS nro_grupos,
         MAX(scorecat) AS scorecat
  FROM perfil_digital WHERE grupo IS NOT NULL GROUP BY nro_telefono_hash, periodo
),
rm AS (
  SELECT nro_telefono_hash, periodo, COUNT(gigas) AS roaming_count_m1, SUM(gigas) AS gigas_total_m1,
         SUM(minutos) AS minutos_total_m1
  FROM roaming GROUP BY nro_telefono_hash, periodo
),
sp AS (
  SELECT *, last_day(make_date(numperiodo // 100, numperiodo % 100, 1)) AS numperiodo_data FROM suscriptora
)
SELECT
  s.nro_telefono_hash, s.numperiodo, s.nro_documento_hash, s.fecingresocliente, s.fecactivacioncontrato,
  s.tipo_adq, s.departamento, s.plan_tarifa, s.cargo_fijo, s.numperiodo_data,
  CAST(date_diff('day', s.fecingresocliente, s.numperiodo_data) AS INTEGER) AS dias_activo_cliente,
  CAST(date_diff('day', s.fecactivacioncontrato, s.numperiodo_data) AS INTEGER) AS dias_activo_contrato,
  c.nro_servicios, c.tipo_convergencia, t.target, a.vchpenalidad, a.fec_fin_adenda,
  pf.nro_grupos, pf.scorecat, rm.roaming_count_m1, rm.gigas_total_m1, rm.minutos_total_m1,
  te.lanzamiento, te.marca, te.modelo,
  CAST(date_diff('day', te.lanzamiento, s.numperiodo_data) AS INTEGER) AS dias_lanzamento,
  tr.trafico_app_1, tr.trafico_app_2, tr.trafico_app_3, tr.trafico_app_4, tr.trafico_app_5, tr.trafico_app_6,
  tr.trafico_app_7, tr.trafico_app_8, tr.trafico_app_9, tr.trafico_total, tr.mins_flujo_1,
  tr.trafico_app_total, tr.mins_flujo_total, tr.trafico_app_tasa, tr.trafico_app_8_tasa, tr.nro_traficos_ceros
FROM sp s
LEFT JOIN convergente c ON c.nro_documento_hash = s.nro_documento_hash AND c.periodo = s.numperiodo
LEFT JOIN target_mes t ON t.nro_telefono_hash = s.nro_telefono_hash AND t.periodo = s.numperiodo
LEFT JOIN adenda a ON a.nro_telefono_hash = s.nro_telefono_hash AND a.numperiodo = s.numperiodo
LEFT JOIN pf ON pf.nro_telefono_hash = s.nro_telefono_hash AND pf.periodo = s.numperiodo
LEFT JOIN rm ON rm.nro_telefono_hash = s.nro_telefono_hash AND rm.periodo = s.numperiodo
LEFT JOIN terminales te ON te.nro_telefono_hash = s.nro_telefono_hash AND te.periodo = s.numperiodo
LEFT JOIN tr ON tr.nro_telefono_hash = s.nro_telefono_hash AND tr.numperiodo = s.numperiodo
