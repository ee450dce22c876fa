-- Bundle attributes of each account copied onto its lines in the same month.
SELECT s.nro_telefono_hash, s.numperiodo, s.nro_documento_hash, c.nro_servicios, c.tipo_convergencia
FROM suscriptora s
LEFT JOIN convergente c ON c.nro_documento_hash = s.nro_documento_hash AND c.periodo = s.numperiodo
