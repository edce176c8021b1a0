SELECT numero_individu, first_requested_at, count(*) AS n_rows,
    count(*) FILTER (_ingested_at > first_requested_at) AS n_rows_since_request,
    (DATE '2026-10-01' - first_requested_at::DATE)::INT AS days_waiting,
    days_waiting > 30 AS is_overdue
FROM (SELECT numero_individu, min(requested_at) AS first_requested_at FROM forget_requests GROUP BY ALL)
JOIN (
    SELECT numero_individu, _ingested_at FROM individu
    UNION ALL SELECT numero_individu, _ingested_at FROM dossier
    UNION ALL SELECT numero_individu, _ingested_at FROM permis
    UNION ALL SELECT numero_individu, _ingested_at FROM prestation
) USING (numero_individu)
WHERE first_requested_at::DATE <= DATE '2026-10-01'
GROUP BY numero_individu, first_requested_at
