-- Appended rows get batch ids that sort after all real ones, and those of messages in the order of the feed.
WITH sent AS (
    SELECT topic, msg_partition, msg_offset, image, numero_individu, msg_ts AS _ingested_at,
        'redpanda_cdc' AS _source_system, printf('~~%010d%020d', msg_partition, msg_offset) AS _batch_id
    FROM messages WHERE outcome = 'usable'
),
sent_registers AS (
    SELECT * EXCLUDE (image), (image ->> 'id')::BIGINT AS id, image ->> 'numero_dossier' AS numero_dossier,
        image ->> 'permis' AS permis,
        DATE '1970-01-01' + (image ->> 'date_naissance')::INT AS date_naissance,
        DATE '1970-01-01' + (image ->> 'date_deces')::INT AS date_deces,
        DATE '1970-01-01' + (image ->> 'date_debut')::INT AS date_debut,
        DATE '1970-01-01' + (image ->> 'date_fin')::INT AS date_fin
    FROM sent WHERE topic <> 'src.prestation'
),
batch AS (SELECT TIMESTAMP '2026-11-01' AS _ingested_at, 'postgres_src' AS _source_system, '~' AS _batch_id),
rebuilt AS (
    WITH individu AS (
        FROM individu
        UNION ALL BY NAME FROM sent_registers WHERE topic = 'src.individu'
        UNION ALL BY NAME FROM src_individu, batch
        WHERE coalesce(id > (SELECT max(id) FROM individu WHERE _source_system = 'postgres_src'), true)
    ),
    dossier AS (FROM dossier UNION ALL BY NAME FROM sent_registers WHERE topic = 'src.dossier'),
    permis AS (FROM permis UNION ALL BY NAME FROM sent_registers WHERE topic = 'src.permis'),
    prestation AS (
        FROM prestation
        UNION ALL BY NAME
        SELECT p.*, _source_system, _batch_id FROM payment_messages AS p JOIN sent USING (msg_partition, msg_offset)
        WHERE topic = 'src.prestation'
        UNION ALL BY NAME FROM src_prestation, batch
        WHERE coalesce(id > (SELECT max(id) FROM prestation WHERE _source_system = 'postgres_src'), true)
    ),
    /* models */
    SELECT judged.*, date_naissance FROM judged LEFT JOIN persons USING (numero_individu)
)
SELECT mois, _source_system, count(*) AS n_payments, count(DISTINCT numero_dossier) AS n_households,
    coalesce(sum(montant_prestation), 0)::DECIMAL(22, 2) AS total_amount,
    count(*) FILTER (NOT is_conforme_couverture) AS n_uncovered,
    count(*) FILTER (type_prestation = 'FORFAIT_ENTRETIEN' AND date_naissance <= '1962-01-01') AS n_senior,
    count(*) FILTER (is_verse_apres_deces) AS n_after_death,
    count(*) FILTER (is_migrant_sans_permis) AS n_without_permit
FROM rebuilt
GROUP BY ALL
