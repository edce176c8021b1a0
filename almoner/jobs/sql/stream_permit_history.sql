WITH changes AS (
    SELECT (image ->> 'id')::BIGINT AS id, lsn, numero_individu, image ->> 'permis' AS permis,
        DATE '1970-01-01' + (image ->> 'date_debut')::INT AS date_debut,
        DATE '1970-01-01' + (image ->> 'date_fin')::INT AS date_fin,
        epoch_ms((envelope ->> 'ts_ms')::BIGINT) AS valid_from
    FROM messages
    WHERE topic = 'src.permis' AND outcome = 'usable' AND lsn IS NOT NULL
        AND json_type(envelope, '$.ts_ms') LIKE '%BIGINT'
    QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY msg_ts, msg_partition, msg_offset) = 1
),
openings AS (
    SELECT * FROM changes AS c
    QUALIFY (c.permis, date_debut, date_fin)
        IS DISTINCT FROM lag((c.permis, date_debut, date_fin)) OVER (PARTITION BY id ORDER BY lsn)
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY lsn) AS valid_to FROM openings
