-- Per month: spine keys, labelled spine keys, conflicting label keys and label keys without a spine row.
WITH s AS (SELECT DISTINCT nro_telefono_hash, numperiodo FROM suscriptora),
t AS (
  SELECT nro_telefono_hash, periodo AS numperiodo, BOOL_OR(target IS NOT NULL) AS has_label,
    MIN(target) AS lo, MAX(target) AS hi
  FROM target_mes GROUP BY nro_telefono_hash, periodo
),
months AS (SELECT numperiodo FROM s UNION SELECT numperiodo FROM t)
SELECT m.numperiodo,
  (SELECT COUNT(*) FROM s WHERE s.numperiodo = m.numperiodo) AS spine_keys,
  (SELECT COUNT(*) FROM s JOIN t ON t.nro_telefono_hash = s.nro_telefono_hash AND t.numperiodo = s.numperiodo
     WHERE s.numperiodo = m.numperiodo AND t.has_label) AS labelled_keys,
  (SELECT COUNT(*) FROM t WHERE t.numperiodo = m.numperiodo AND t.lo = 0 AND t.hi = 1) AS conflicting_keys,
  (SELECT COUNT(*) FROM t WHERE t.numperiodo = m.numperiodo AND NOT EXISTS (
     SELECT 1 FROM s WHERE s.nro_telefono_hash = t.nro_telefono_hash AND s.numperiodo = t.numperiodo)) AS orphan_label_keys
FROM months m
