-- The enriched rows, reduced to the columns the roll-ups read.
SELECT nro_telefono_hash, numperiodo, nro_documento_hash, tipo_adq, target, vchpenalidad, nro_grupos, scorecat,
  roaming_count_m1, gigas_total_m1, minutos_total_m1, dias_lanzamento, trafico_app_total, trafico_app_tasa,
  trafico_app_8, mins_flujo_total, nro_servicios
FROM e
