-- Rows, distinct rows, distinct keys and repeated keys of every raw table.
SELECT 'suscriptora' AS table_name, (SELECT COUNT(*) FROM suscriptora) AS rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM suscriptora)) AS distinct_rows,
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, numperiodo FROM suscriptora)) AS distinct_keys,
  (SELECT COUNT(*) FROM (SELECT 1 FROM suscriptora GROUP BY nro_telefono_hash, numperiodo HAVING COUNT(*) >= 2)) AS repeated_keys
UNION ALL
SELECT 'target_mes', (SELECT COUNT(*) FROM target_mes), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM target_mes)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, periodo FROM target_mes)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM target_mes GROUP BY nro_telefono_hash, periodo HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'adenda', (SELECT COUNT(*) FROM adenda), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM adenda)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, numperiodo FROM adenda)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM adenda GROUP BY nro_telefono_hash, numperiodo HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'perfil_digital', (SELECT COUNT(*) FROM perfil_digital), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM perfil_digital)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, periodo FROM perfil_digital)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM perfil_digital GROUP BY nro_telefono_hash, periodo HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'roaming', (SELECT COUNT(*) FROM roaming), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM roaming)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT id_registro FROM roaming)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM roaming GROUP BY id_registro HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'terminales', (SELECT COUNT(*) FROM terminales), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM terminales)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, periodo FROM terminales)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM terminales GROUP BY nro_telefono_hash, periodo HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'trafico', (SELECT COUNT(*) FROM trafico), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM trafico)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_telefono_hash, numperiodo FROM trafico)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM trafico GROUP BY nro_telefono_hash, numperiodo HAVING COUNT(*) >= 2))
UNION ALL
SELECT 'convergente', (SELECT COUNT(*) FROM convergente), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM convergente)),
  (SELECT COUNT(*) FROM (SELECT DISTINCT nro_documento_hash, periodo FROM convergente)),
  (SELECT COUNT(*) FROM (SELECT 1 FROM convergente GROUP BY nro_documento_hash, periodo HAVING COUNT(*) >= 2))
