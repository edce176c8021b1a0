SELECT topic,
    count(*) FILTER (NOT is_erased) AS n_appended,
    count(*) FILTER (is_erased) AS n_suppressed,
    count(DISTINCT numero_individu) FILTER (is_erased) AS n_suppressed_persons,
    0::BIGINT AS n_leaked
FROM (SELECT *, (numero_individu IN (SELECT numero_individu FROM forget_requests)) IS TRUE AS is_erased FROM messages)
WHERE outcome = 'usable'
GROUP BY topic
