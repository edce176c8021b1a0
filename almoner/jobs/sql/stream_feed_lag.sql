SELECT topic, msg_ts::DATE AS jour, count(*) AS n_changes, count(*) FILTER (lag_seconds > 24 * 3600) AS n_late,
    min(lag_seconds) / 3600 AS min_lag_hours, max(lag_seconds) / 3600 AS max_lag_hours
FROM (
    SELECT topic, msg_ts, (epoch_us(msg_ts) - (envelope ->> 'ts_ms')::BIGINT * 1000) / 1e6 AS lag_seconds
    FROM envelopes
    WHERE json_type(envelope, '$.ts_ms') LIKE '%BIGINT'
)
GROUP BY ALL
