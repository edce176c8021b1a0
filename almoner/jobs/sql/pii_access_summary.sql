SELECT date_trunc('month', executed_at)::DATE AS mois, role_courant, count(*) AS n_runs,
    count(*) FILTER (role_courant IN ('gestionnaire_dossier', 'dpo', 'auditeur')) AS n_exposing,
    count(*) FILTER (commande = 'build') AS n_builds,
    coalesce(sum(len(results)), 0)::BIGINT AS n_nodes,
    last(invocation_id ORDER BY executed_at, invocation_id) AS last_invocation_id
FROM run_events
GROUP BY ALL
