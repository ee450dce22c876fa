-- Line mean label and penalty total of the previous calendar month.
WITH cur AS (SELECT DISTINCT nro_telefono_hash, numperiodo FROM e),
prev AS (
  SELECT nro_telefono_hash, CASE WHEN numperiodo % 100 = 12 THEN numperiodo + 89 ELSE numperiodo + 1 END AS numperiodo,
    AVG(target) AS telefone_ultimo_evento_30d, SUM(vchpenalidad) AS vchpenalidad_30d
  FROM e GROUP BY nro_telefono_hash, numperiodo
)
SELECT cur.nro_telefono_hash, cur.numperiodo, telefone_ultimo_evento_30d, vchpenalidad_30d
FROM cur LEFT JOIN prev ON prev.nro_telefono_hash = cur.nro_telefono_hash AND prev.numperiodo = cur.numperiodo
