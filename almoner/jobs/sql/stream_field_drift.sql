WITH sightings AS (
    SELECT topic, msg_ts, unnest(json_keys(image)) AS field_name FROM images
)
SELECT topic, field_name, count(*) AS n_present,
    (SELECT count(image) FROM images AS i WHERE i.topic = s.topic) - count(*) AS n_absent,
    min(msg_ts) AS first_seen, max(msg_ts) AS last_seen,
    EXISTS (SELECT 1 FROM source_columns WHERE 'src.' || table_name = topic AND field = field_name) AS is_declared
FROM sightings AS s
GROUP BY topic, field_name
