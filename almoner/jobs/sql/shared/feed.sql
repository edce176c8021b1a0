-- The messages of the change feed with their row images and outcomes.
source_columns AS (
    SELECT table_name, unnest(names) AS field, unnest(kinds) AS kind, generate_subscripts(names, 1) AS place
    FROM (VALUES
        ('individu',
            ['id', 'numero_individu', 'nom', 'prenom', 'email', 'navs', 'sexe', 'date_naissance', 'date_deces'],
            ['integer', 'text', 'text', 'text', 'text', 'text', 'text', 'date', 'date']),
        ('dossier',
            ['id', 'numero_dossier', 'numero_individu', 'date_debut', 'date_fin'],
            ['integer', 'text', 'text', 'date', 'date']),
        ('permis',
            ['id', 'numero_individu', 'permis', 'date_debut', 'date_fin'],
            ['integer', 'text', 'text', 'date', 'date']),
        ('prestation',
            ['id', 'numero_individu', 'type_prestation', 'montant_prestation',
                'date_debut_prestation', 'date_fin_prestation', 'date_prestation'],
            ['text', 'text', 'text', 'amount', 'date', 'date', 'date'])
    ) AS t(table_name, names, kinds)
),
envelopes AS (
    SELECT *,
        CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS document,
        CASE
            WHEN json_type(document, '$.after') = 'OBJECT' THEN document
            WHEN json_type(document, '$.payload') = 'OBJECT' THEN document -> 'payload'
            WHEN json_type(document) = 'OBJECT' THEN document
        END AS envelope
    FROM cdc_messages
),
images AS (
    SELECT *,
        CASE WHEN json_type(envelope, '$.after') = 'OBJECT' THEN envelope -> 'after' END AS image,
        CASE WHEN json_type(envelope, '$.source.lsn') LIKE '%BIGINT' THEN (envelope ->> '$.source.lsn')::BIGINT END
            AS lsn
    FROM envelopes
),
wrongly_encoded AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, true AS is_wrong
    FROM images JOIN source_columns ON topic = 'src.' || table_name
    WHERE json_type(image -> field) <> 'NULL' AND NOT CASE kind
        WHEN 'text' THEN json_type(image -> field) = 'VARCHAR'
        WHEN 'amount' THEN json_type(image -> field) = 'VARCHAR'
            AND coalesce(octet_length(try(from_base64(image ->> field))) BETWEEN 1 AND 6, false)
        ELSE json_type(image -> field) LIKE '%BIGINT'
    END
),
messages AS (
    SELECT i.*,
        image ->> 'numero_individu' AS numero_individu,
        CASE
            WHEN msg_value IS NULL OR (envelope IS NOT NULL AND image IS NULL) THEN 'skipped'
            WHEN (image ->> 'id') IS NOT NULL AND is_wrong IS NULL THEN 'usable'
            ELSE 'bad'
        END AS outcome
    FROM images AS i LEFT JOIN wrongly_encoded USING (topic, msg_partition, msg_offset)
    WHERE topic IN (SELECT 'src.' || table_name FROM source_columns)
),
payment_messages AS (
    SELECT msg_partition, msg_offset, image ->> 'id' AS id, numero_individu,
        image ->> 'type_prestation' AS type_prestation,
        ((('0x' || digits)::BIGINT - if(digits >= '8', 1::BIGINT << (4 * length(digits)), 0)) * 0.01)::DECIMAL(12, 2)
            AS montant_prestation,
        DATE '1970-01-01' + (image ->> 'date_debut_prestation')::INT AS date_debut_prestation,
        DATE '1970-01-01' + (image ->> 'date_fin_prestation')::INT AS date_fin_prestation,
        DATE '1970-01-01' + (image ->> 'date_prestation')::INT AS date_prestation,
        msg_ts AS _ingested_at
    FROM (
        SELECT *, hex(try(from_base64(image ->> 'montant_prestation'))) AS digits
        FROM messages
        WHERE topic = 'src.prestation' AND outcome = 'usable'
    )
)
