-- Training row count of every grouped category value.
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
)
SELECT column_name, grouped_value, COUNT(*) AS count FROM grouped GROUP BY column_name, grouped_value
