SELECT zone_name, table_name, n_rows, total_amount::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT 'silver', 'stg_individu', count(*), NULL FROM persons
    UNION ALL SELECT 'silver', 'stg_dossier', count(*), NULL FROM memberships
    UNION ALL SELECT 'silver', 'stg_permis', count(*), NULL FROM permits
    UNION ALL SELECT 'silver', 'stg_prestation', count(*), sum(montant_prestation) FROM payments
    UNION ALL SELECT 'silver', 'stg_couverture_unifiee', count(*), NULL FROM coverage
    UNION ALL SELECT 'gold', 'fct_prestations', count(*), sum(montant_prestation) FROM facts
    UNION ALL SELECT 'gold', 'agg_prestations_mensuelles', count(*), sum(total_mensuel) FROM payee_months
    UNION ALL SELECT 'gold', 'agg_loyers_dossier_mensuel', count(*), sum(total_loyer) FROM household_months
    UNION ALL SELECT 'gold', 'dim_calendrier', count(*), NULL FROM calendar
) AS t(zone_name, table_name, n_rows, total_amount)
