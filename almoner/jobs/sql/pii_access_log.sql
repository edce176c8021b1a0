SELECT invocation_id, executed_at, commande, role_courant,
    (role_courant IN ('gestionnaire_dossier', 'dpo', 'auditeur')) IS TRUE AS pii_exposees,
    coalesce(len(results), 0)::INT AS nb_noeuds
FROM run_events
