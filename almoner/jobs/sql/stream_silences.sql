SELECT *, if(silent_hours > 72, 'error', 'warn') AS status
FROM (
    SELECT topic, lag(msg_ts) OVER (PARTITION BY topic ORDER BY msg_ts) AS silent_from, msg_ts AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 / 3600 AS silent_hours
    FROM cdc_messages
)
WHERE silent_hours > 24
