-- Month end and customer and contract tenure in days per subscriber row.
SELECT nro_telefono_hash, numperiodo, nro_documento_hash, numperiodo_data,
  CAST(date_diff('day', fecingresocliente, numperiodo_data) AS INTEGER) AS dias_activo_cliente,
  CAST(date_diff('day', fecactivacioncontrato, numperiodo_data) AS INTEGER) AS dias_activo_contrato
FROM (SELECT *, last_day(make_date(numperiodo // 100, numperiodo % 100, 1)) AS numperiodo_data FROM suscriptora)
