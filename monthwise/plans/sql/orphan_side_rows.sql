-- Side-table rows whose line-month (account-month for bundles) has no subscriber row.
WITH sl AS (SELECT DISTINCT nro_telefono_hash, numperiodo FROM suscriptora),
sa AS (SELECT DISTINCT nro_documento_hash, numperiodo FROM suscriptora WHERE nro_documento_hash IS NOT NULL)
SELECT 'target_mes' AS table_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL) AS orphan_rows
FROM target_mes x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.periodo
UNION ALL
SELECT 'adenda', COUNT(*), COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL)
FROM adenda x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.numperiodo
UNION ALL
SELECT 'perfil_digital', COUNT(*), COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL)
FROM perfil_digital x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.periodo
UNION ALL
SELECT 'roaming', COUNT(*), COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL)
FROM roaming x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.periodo
UNION ALL
SELECT 'terminales', COUNT(*), COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL)
FROM terminales x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.periodo
UNION ALL
SELECT 'trafico', COUNT(*), COUNT(*) FILTER (WHERE sl.nro_telefono_hash IS NULL)
FROM trafico x LEFT JOIN sl ON sl.nro_telefono_hash = x.nro_telefono_hash AND sl.numperiodo = x.numperiodo
UNION ALL
SELECT 'convergente', COUNT(*), COUNT(*) FILTER (WHERE sa.nro_documento_hash IS NULL)
FROM convergente x LEFT JOIN sa ON sa.nro_documento_hash = x.nro_documento_hash AND sa.numperiodo = x.periodo
