SELECT * FROM cdc_messages
WHERE msg_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, msg_key, msg_value ORDER BY msg_ts, msg_partition, msg_offset) = 1
