-- Exact AUC of the line's monthly penalty total against its label, per month, ties counting one half.
WITH u AS (SELECT DISTINCT * FROM target_mes WHERE periodo IN (202111, 202112, 202201, 202202, 202203) AND target IS NOT NULL),
pen AS (SELECT nro_telefono_hash, numperiodo, SUM(vchpenalidad) AS pen FROM adenda GROUP BY nro_telefono_hash, numperiodo),
s AS (
  SELECT u.periodo, u.target, COALESCE(pen.pen, 0) AS score
  FROM u LEFT JOIN pen ON pen.nro_telefono_hash = u.nro_telefono_hash AND pen.numperiodo = u.periodo
),
g AS (
  SELECT periodo, score, COUNT(*) FILTER (WHERE target = 1) AS p, COUNT(*) FILTER (WHERE target = 0) AS n
  FROM s GROUP BY periodo, score
),
r AS (
  SELECT *, COALESCE(SUM(n) OVER (PARTITION BY periodo ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM g
)
SELECT periodo, CAST(SUM(p) AS BIGINT) AS n_pos, CAST(SUM(n) AS BIGINT) AS n_neg,
  CASE WHEN SUM(p) > 0 AND SUM(n) > 0 THEN SUM(p * (below + n / 2.0)) / (SUM(p) * SUM(n)) END AS auc
FROM r GROUP BY periodo
