-- The month to score with each category replaced by its training mean label and count.
WITH t AS (SELECT * FROM e WHERE numperiodo IN (202111, 202112, 202201, 202202, 202203) AND target IS NOT NULL),
long AS (
  SELECT 'tipo_adq' AS column_name, COALESCE(tipo_adq, 'Missing') AS value, target FROM t
  UNION ALL SELECT 'departamento', COALESCE(departamento, 'Missing'), target FROM t
  UNION ALL SELECT 'plan_tarifa', COALESCE(plan_tarifa, 'Missing'), target FROM t
  UNION ALL SELECT 'marca', COALESCE(marca, 'Missing'), target FROM t
  UNION ALL SELECT 'modelo', COALESCE(modelo, 'Missing'), target FROM t
  UNION ALL SELECT 'tipo_convergencia', COALESCE(tipo_convergencia, 'Missing'), target FROM t
  UNION ALL SELECT 'lanzamiento', COALESCE(strftime(lanzamiento, '%Y-%m-%d'), 'Missing'), target FROM t
  UNION ALL SELECT 'fec_fin_adenda', COALESCE(strftime(fec_fin_adenda, '%Y-%m-%d'), 'Missing'), target FROM t
),
c AS (SELECT column_name, value, COUNT(*) AS rows FROM long GROUP BY column_name, value),
tot AS (SELECT column_name, SUM(rows) AS total, COUNT(*) AS levels FROM c GROUP BY column_name),
fit AS (
  SELECT c.column_name, c.value, c.rows, c.rows / tot.total AS share,
    CASE WHEN tot.levels > 2 THEN c.rows / tot.total >= 0.1 ELSE TRUE END AS kept
  FROM c JOIN tot ON tot.column_name = c.column_name
),
grouped AS (
  SELECT long.column_name, CASE WHEN fit.kept THEN long.value ELSE '-999' END AS grouped_value, long.target
  FROM long JOIN fit ON fit.column_name = long.column_name AND fit.value = long.value
),
means AS (SELECT column_name, grouped_value, COUNT(*) AS rows, AVG(target) AS mean_target FROM grouped GROUP BY column_name, grouped_value)
SELECT s.nro_telefono_hash, s.numperiodo,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'tipo_adq' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'tipo_adq' AND fit.kept AND fit.value = COALESCE(s.tipo_adq, 'Missing')) THEN COALESCE(s.tipo_adq, 'Missing') ELSE '-999' END) AS tipo_adq,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'tipo_adq' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'tipo_adq' AND fit.kept AND fit.value = COALESCE(s.tipo_adq, 'Missing')) THEN COALESCE(s.tipo_adq, 'Missing') ELSE '-999' END), 0) AS tipo_adq_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'departamento' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'departamento' AND fit.kept AND fit.value = COALESCE(s.departamento, 'Missing')) THEN COALESCE(s.departamento, 'Missing') ELSE '-999' END) AS departamento,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'departamento' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'departamento' AND fit.kept AND fit.value = COALESCE(s.departamento, 'Missing')) THEN COALESCE(s.departamento, 'Missing') ELSE '-999' END), 0) AS departamento_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'plan_tarifa' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'plan_tarifa' AND fit.kept AND fit.value = COALESCE(s.plan_tarifa, 'Missing')) THEN COALESCE(s.plan_tarifa, 'Missing') ELSE '-999' END) AS plan_tarifa,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'plan_tarifa' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'plan_tarifa' AND fit.kept AND fit.value = COALESCE(s.plan_tarifa, 'Missing')) THEN COALESCE(s.plan_tarifa, 'Missing') ELSE '-999' END), 0) AS plan_tarifa_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'marca' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'marca' AND fit.kept AND fit.value = COALESCE(s.marca, 'Missing')) THEN COALESCE(s.marca, 'Missing') ELSE '-999' END) AS marca,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'marca' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'marca' AND fit.kept AND fit.value = COALESCE(s.marca, 'Missing')) THEN COALESCE(s.marca, 'Missing') ELSE '-999' END), 0) AS marca_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'modelo' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'modelo' AND fit.kept AND fit.value = COALESCE(s.modelo, 'Missing')) THEN COALESCE(s.modelo, 'Missing') ELSE '-999' END) AS modelo,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'modelo' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'modelo' AND fit.kept AND fit.value = COALESCE(s.modelo, 'Missing')) THEN COALESCE(s.modelo, 'Missing') ELSE '-999' END), 0) AS modelo_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'tipo_convergencia' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'tipo_convergencia' AND fit.kept AND fit.value = COALESCE(s.tipo_convergencia, 'Missing')) THEN COALESCE(s.tipo_convergencia, 'Missing') ELSE '-999' END) AS tipo_convergencia,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'tipo_convergencia' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'tipo_convergencia' AND fit.kept AND fit.value = COALESCE(s.tipo_convergencia, 'Missing')) THEN COALESCE(s.tipo_convergencia, 'Missing') ELSE '-999' END), 0) AS tipo_convergencia_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'lanzamiento' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'lanzamiento' AND fit.kept AND fit.value = COALESCE(strftime(s.lanzamiento, '%Y-%m-%d'), 'Missing')) THEN COALESCE(strftime(s.lanzamiento, '%Y-%m-%d'), 'Missing') ELSE '-999' END) AS lanzamiento,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'lanzamiento' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'lanzamiento' AND fit.kept AND fit.value = COALESCE(strftime(s.lanzamiento, '%Y-%m-%d'), 'Missing')) THEN COALESCE(strftime(s.lanzamiento, '%Y-%m-%d'), 'Missing') ELSE '-999' END), 0) AS lanzamiento_count,
  (SELECT m.mean_target FROM means m WHERE m.column_name = 'fec_fin_adenda' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'fec_fin_adenda' AND fit.kept AND fit.value = COALESCE(strftime(s.fec_fin_adenda, '%Y-%m-%d'), 'Missing')) THEN COALESCE(strftime(s.fec_fin_adenda, '%Y-%m-%d'), 'Missing') ELSE '-999' END) AS fec_fin_adenda,
  COALESCE((SELECT m.rows FROM means m WHERE m.column_name = 'fec_fin_adenda' AND m.grouped_value = CASE WHEN EXISTS (SELECT 1 FROM fit WHERE fit.column_name = 'fec_fin_adenda' AND fit.kept AND fit.value = COALESCE(strftime(s.fec_fin_adenda, '%Y-%m-%d'), 'Missing')) THEN COALESCE(strftime(s.fec_fin_adenda, '%Y-%m-%d'), 'Missing') ELSE '-999' END), 0) AS fec_fin_adenda_count
FROM e s WHERE s.numperiodo = 202204
