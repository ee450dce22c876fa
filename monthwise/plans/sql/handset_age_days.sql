-- Handset model age in days at each month end.
SELECT nro_telefono_hash, periodo, lanzamiento, marca, modelo,
  CAST(date_diff('day', lanzamiento, last_day(make_date(periodo // 100, periodo % 100, 1))) AS INTEGER) AS dias_lanzamento
FROM terminales
