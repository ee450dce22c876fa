-- Token count and top score per line and month, over profile rows with a group list.
SELECT nro_telefono_hash, periodo, CAST(SUM(len(string_split(grupo, '|'))) AS BIGINT) AS nro_grupos,
  MAX(scorecat) AS scorecat
FROM perfil_digital WHERE grupo IS NOT NULL GROUP BY nro_telefono_hash, periodo
