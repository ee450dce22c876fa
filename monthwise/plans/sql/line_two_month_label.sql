-- Line mean label exactly two calendar months earlier.
WITH cur AS (SELECT DISTINCT nro_telefono_hash, numperiodo FROM e),
prev AS (
  SELECT nro_telefono_hash, CASE WHEN numperiodo % 100 >= 11 THEN numperiodo + 90 ELSE numperiodo + 2 END AS numperiodo,
    AVG(target) AS telefone_ultimo_evento_60d
  FROM e GROUP BY nro_telefono_hash, numperiodo
)
SELECT cur.nro_telefono_hash, cur.numperiodo, telefone_ultimo_evento_60d
FROM cur LEFT JOIN prev ON prev.nro_telefono_hash = cur.nro_telefono_hash AND prev.numperiodo = cur.numperiodo
