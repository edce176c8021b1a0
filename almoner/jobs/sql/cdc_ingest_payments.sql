SELECT *, 'redpanda_cdc' AS _source_system,
    regexp_replace(
        md5(concat_ws('/', 'src.prestation', msg_partition, msg_offset)),
        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'
    ) AS _batch_id
FROM payment_messages
