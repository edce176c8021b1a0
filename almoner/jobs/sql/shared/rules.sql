-- Aggregates and findings, and the number of failures of each business rule.
payee_months AS (
    SELECT numero_individu, mois, sum(montant_prestation)::DECIMAL(22, 2) AS total_mensuel, count(*) AS nb_versements
    FROM payments
    GROUP BY ALL
),
household_months AS (
    SELECT numero_dossier, mois, count(*) AS nb_loyers_du_mois, sum(montant_prestation)::DECIMAL(22, 2) AS total_loyer
    FROM judged
    WHERE type_prestation = 'LOYER' AND numero_dossier IS NOT NULL
    GROUP BY ALL
),
membership_pairs AS (
    SELECT numero_individu,
        a.numero_dossier AS dossier_a, a.date_debut AS periode_a_debut, a.date_fin_normalisee AS periode_a_fin,
        b.numero_dossier AS dossier_b, b.date_debut AS periode_b_debut, b.date_fin_normalisee AS periode_b_fin
    FROM memberships AS a JOIN memberships AS b USING (numero_individu)
    WHERE b.date_debut BETWEEN a.date_debut + 1 AND a.date_fin_normalisee
),
permit_pairs AS (
    SELECT numero_individu,
        a.permis AS permis_a, a.date_debut AS periode_a_debut, a.date_fin_normalisee AS periode_a_fin,
        b.permis AS permis_b, b.date_debut AS periode_b_debut, b.date_fin_normalisee AS periode_b_fin
    FROM permits AS a JOIN permits AS b USING (numero_individu)
    WHERE b.date_debut BETWEEN a.date_debut + 1 AND a.date_fin_normalisee
),
repeated_allowances AS (
    SELECT numero_individu, mois, count(*) AS nb_forfaits
    FROM payments
    WHERE type_prestation = 'FORFAIT_ENTRETIEN'
    GROUP BY ALL
    HAVING nb_forfaits > 1
),
orphan_payees AS (
    SELECT numero_individu, count(*) AS nb_prestations_orphelines
    FROM payments ANTI JOIN persons USING (numero_individu)
    GROUP BY ALL
),
reconciliation AS (
    SELECT *, nb_bronze - nb_gold AS lignes_perdues, 10 * lignes_perdues > nb_bronze AS is_excessive
    FROM (SELECT (SELECT count(*) FROM prestation) AS nb_bronze, (SELECT count(*) FROM facts) AS nb_gold)
),
rule_failures(regle, table_name, blocks_when, n_failures) AS (
    SELECT 'RG_06', 'stg_individu', 'strict', count(biography_fault) FROM persons
    UNION ALL SELECT 'RG_09', 'stg_permis', 'strict', count(*) FROM permits WHERE NOT is_permis_valide
    UNION ALL SELECT 'RG_10', 'stg_prestation', 'strict', count(*) FROM payments WHERE NOT is_type_valide
    UNION ALL SELECT 'RG_13', 'stg_dossier', 'strict', count(*) FROM membership_pairs
    UNION ALL SELECT 'RG_14', 'stg_prestation', 'strict', count(*) FROM payments WHERE montant_prestation <= 0
    UNION ALL SELECT 'RG_15', 'fct_prestations', 'never', count(*) FROM facts WHERE is_montant_suspect
    UNION ALL SELECT 'RG_16', 'stg_prestation', 'strict', count(*) FROM repeated_allowances
    UNION ALL SELECT 'RG_17', 'agg_loyers_dossier_mensuel', 'strict', count(*)
        FROM household_months WHERE nb_loyers_du_mois > 1
    UNION ALL SELECT 'RG_18', 'fct_prestations', 'never', count(*) FROM facts WHERE NOT is_conforme_couverture
    UNION ALL SELECT 'RG_19', 'agg_prestations_mensuelles', 'never', count(*)
        FROM payee_months WHERE total_mensuel > 5000
    UNION ALL SELECT 'RG_20', 'fct_prestations', 'never', count(*) FROM facts WHERE is_alerte_senior
    UNION ALL SELECT 'RG_23', 'stg_prestation', 'strict', count(*) FROM orphan_payees
    UNION ALL SELECT 'RG_24', 'fct_prestations', 'always', count(*) FROM reconciliation WHERE is_excessive
    UNION ALL SELECT 'RG_25', 'fct_prestations', 'never', count(*) FROM facts WHERE is_alerte_lamal_age
    UNION ALL SELECT 'RG_26', 'fct_prestations', 'strict', count(*) FROM facts WHERE is_verse_apres_deces
    UNION ALL SELECT 'RG_27', 'fct_prestations', 'never', count(*) FROM facts WHERE is_migrant_sans_permis
    UNION ALL SELECT 'RG_28', 'stg_individu', 'strict', count(*) FROM persons WHERE NOT is_navs_valide
    UNION ALL SELECT 'RG_29', 'stg_permis', 'strict', count(*) FROM permit_pairs
),
bronze_health(table_name, least_rows, n_rows, last_ingested_at) AS (
    SELECT 'individu', 5, count(*), max(_ingested_at) FROM individu
    UNION ALL SELECT 'dossier', 5, count(*), max(_ingested_at) FROM dossier
    UNION ALL SELECT 'permis', 3, count(*), max(_ingested_at) FROM permis
    UNION ALL SELECT 'prestation', 10, count(*), max(_ingested_at) FROM prestation
),
snapshots AS (
    SELECT unnest(['2024-01-01', '2025-01-01', '2026-01-01', '2026-07-01', '2026-10-01']::TIMESTAMP[]) AS taken_at
),
permits_seen AS (
    SELECT s.taken_at, p.*
    FROM snapshots AS s JOIN permis AS p ON p._ingested_at <= s.taken_at
    QUALIFY row_number() OVER (PARTITION BY s.taken_at, p.id ORDER BY p._ingested_at DESC, p._batch_id DESC) = 1
),
last_catalog AS (
    SELECT * FROM catalog_columns QUALIFY observed_at = max(observed_at) OVER (PARTITION BY branch_name)
),
observations AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY branch_name ORDER BY observed_at) AS previous_at
    FROM (SELECT DISTINCT branch_name, observed_at FROM catalog_columns)
    QUALIFY previous_at IS NOT NULL
),
bronze_drift AS (
    SELECT branch_name, observed_at, previous_at, table_name, column_name,
        CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
        old_type, new_type
    FROM (
        SELECT o.*, table_name, column_name, data_type AS old_type
        FROM observations AS o
        JOIN catalog_columns AS c ON c.branch_name = o.branch_name AND c.observed_at = o.previous_at
        WHERE table_schema = 'bronze'
    ) FULL JOIN (
        SELECT o.*, table_name, column_name, data_type AS new_type
        FROM observations AS o JOIN catalog_columns USING (branch_name, observed_at)
        WHERE table_schema = 'bronze'
    ) USING (branch_name, observed_at, previous_at, table_name, column_name)
    WHERE old_type IS DISTINCT FROM new_type
),
lineage_links AS (
    SELECT DISTINCT * FROM (
        SELECT entry.node AS node, unnest(entry.depends_on) AS input
        FROM (SELECT unnest(results) AS entry FROM run_events)
    )
    WHERE node IS NOT NULL AND input IS NOT NULL
),
dashboard_upstreams AS (
    WITH RECURSIVE reached(exposure, upstream_node, hops) USING KEY (exposure, upstream_node) AS (
        SELECT DISTINCT node, node, 0 FROM lineage_links WHERE starts_with(node, 'exposure.')
        UNION ALL
        SELECT DISTINCT r.exposure, l.input, r.hops + 1
        FROM reached AS r
        JOIN lineage_links AS l ON l.node = r.upstream_node
        ANTI JOIN recurring.reached AS seen ON seen.exposure = r.exposure AND seen.upstream_node = l.input
    )
    SELECT * FROM reached WHERE hops > 0
)
