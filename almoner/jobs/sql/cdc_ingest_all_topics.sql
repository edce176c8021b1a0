SELECT topic, count(*) AS n_messages,
    count(*) FILTER (outcome = 'usable') AS n_appended,
    count(*) FILTER (outcome = 'skipped') AS n_skipped,
    count(*) FILTER (outcome = 'bad') AS n_bad,
    count(DISTINCT image ->> 'id') FILTER (outcome = 'usable') AS n_ids
FROM messages
GROUP BY ALL
