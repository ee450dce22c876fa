-- Every feature row's categorical columns with NULL replaced by Missing; dates as ISO text.
SELECT nro_telefono_hash, numperiodo, COALESCE(tipo_adq, 'Missing') AS tipo_adq,
  COALESCE(departamento, 'Missing') AS departamento, COALESCE(plan_tarifa, 'Missing') AS plan_tarifa,
  COALESCE(marca, 'Missing') AS marca, COALESCE(modelo, 'Missing') AS modelo,
  COALESCE(tipo_convergencia, 'Missing') AS tipo_convergencia,
  COALESCE(strftime(lanzamiento, '%Y-%m-%d'), 'Missing') AS lanzamiento,
  COALESCE(strftime(fec_fin_adenda, '%Y-%m-%d'), 'Missing') AS fec_fin_adenda
FROM e
