-- Every raw acquisition-type value with its rows, distinct lines and pivot membership.
SELECT tipo_adq, COUNT(*) AS rows, COUNT(DISTINCT nro_telefono_hash) AS lines,
  COALESCE(tipo_adq IN ('tipo1', 'tipo2'), FALSE) AS in_pivot
FROM suscriptora GROUP BY tipo_adq
