SELECT msg_partition, msg_offset, (image ->> 'id')::BIGINT AS id, numero_individu, image ->> 'nom' AS nom,
    image ->> 'prenom' AS prenom, image ->> 'email' AS email, image ->> 'navs' AS navs, image ->> 'sexe' AS sexe,
    DATE '1970-01-01' + (image ->> 'date_naissance')::INT AS date_naissance,
    DATE '1970-01-01' + (image ->> 'date_deces')::INT AS date_deces,
    msg_ts AS _ingested_at, 'redpanda_cdc' AS _source_system,
    regexp_replace(
        md5(concat_ws('/', topic, msg_partition, msg_offset)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    ) AS _batch_id
FROM messages
WHERE topic = 'src.individu' AND outcome = 'usable'
