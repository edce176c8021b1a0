WITH deciding AS (
    SELECT *, coalesce(image ->> 'id', envelope ->> '$.before.id')::BIGINT AS id
    FROM messages
    WHERE topic = 'src.dossier' AND lsn IS NOT NULL AND (
        outcome = 'usable'
        OR (image IS NULL AND (envelope ->> 'op') = 'd' AND json_type(envelope, '$.before.id') LIKE '%BIGINT')
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT id, image ->> 'numero_dossier' AS numero_dossier, numero_individu,
    DATE '1970-01-01' + (image ->> 'date_debut')::INT AS date_debut,
    DATE '1970-01-01' + (image ->> 'date_fin')::INT AS date_fin,
    lsn
FROM deciding
WHERE outcome = 'usable'
