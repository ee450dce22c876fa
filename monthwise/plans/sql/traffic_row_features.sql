-- Traffic totals, shares and idle-app counts per traffic row.
SELECT nro_telefono_hash, numperiodo, trafico_app_8, trafico_total,
  trafico_app_1 + trafico_app_2 + trafico_app_3 + trafico_app_4 + trafico_app_5
    + trafico_app_6 + trafico_app_7 + trafico_app_8 + trafico_app_9 AS trafico_app_total,
  mins_flujo_1 + mins_flujo_1 AS mins_flujo_total,
  (trafico_app_1 + trafico_app_2 + trafico_app_3 + trafico_app_4 + trafico_app_5
    + trafico_app_6 + trafico_app_7 + trafico_app_8 + trafico_app_9) / NULLIF(trafico_total, 0) AS trafico_app_tasa,
  trafico_app_8 / NULLIF(trafico_total, 0) AS trafico_app_8_tasa,
  CAST((CASE WHEN trafico_app_1 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_2 = 0 THEN 1 ELSE 0 END)
    + (CASE WHEN trafico_app_3 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_4 = 0 THEN 1 ELSE 0 END)
    + (CASE WHEN trafico_app_5 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_6 = 0 THEN 1 ELSE 0 END)
    + (CASE WHEN trafico_app_7 = 0 THEN 1 ELSE 0 END) + (CASE WHEN trafico_app_8 = 0 THEN 1 ELSE 0 END)
    + (CASE WHEN trafico_app_9 = 0 THEN 1 ELSE 0 END) AS INTEGER) AS nro_traficos_ceros
FROM trafico
