-- Roaming records with data, gigabytes and minutes per line and booked month.
SELECT nro_telefono_hash, periodo, COUNT(gigas) AS roaming_count_m1, SUM(gigas) AS gigas_total_m1,
  SUM(minutos) AS minutos_total_m1
FROM roaming GROUP BY nro_telefono_hash, periodo
