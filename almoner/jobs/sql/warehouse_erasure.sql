WITH named AS (
    SELECT topic, msg_partition, msg_offset,
        CASE
            WHEN json_type(image -> 'numero_individu') = 'VARCHAR' THEN image ->> 'numero_individu'
            WHEN document IS NULL THEN regexp_extract_all(msg_value, '"numero_individu":"([^"]*)"', 1)[1]
        END AS person
    FROM images
),
stored(store_name, numero_individu) AS (
    SELECT 'individu', numero_individu FROM individu
    UNION ALL SELECT 'dossier', numero_individu FROM dossier
    UNION ALL SELECT 'permis', numero_individu FROM permis
    UNION ALL SELECT 'prestation', numero_individu FROM prestation
    UNION ALL SELECT 'facts', numero_individu FROM facts
    UNION ALL SELECT 'permit_history', numero_individu FROM (/* permit_history_snapshot */)
    UNION ALL SELECT 'test_failures', numero_individu FROM membership_pairs
    UNION ALL SELECT 'feed_events', person FROM named NATURAL JOIN (/* stream_drop_replays */)
    UNION ALL SELECT 'feed_quarantine', person FROM named NATURAL JOIN messages WHERE outcome = 'bad'
)
SELECT store_name, count(*) AS n_before,
    count(*) FILTER (numero_individu IN (SELECT numero_individu FROM forget_requests)) AS n_requested,
    CASE store_name
        WHEN 'facts' THEN (SELECT count(DISTINCT id) FROM prestation ANTI JOIN forget_requests USING (numero_individu))
        ELSE count(*) FILTER (numero_individu IN (SELECT numero_individu FROM forget_requests) IS NOT TRUE)
    END AS n_after,
    0::BIGINT AS n_left
FROM stored
GROUP BY store_name
