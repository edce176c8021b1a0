WITH first_build AS (
    WITH cutoff AS (SELECT TIMESTAMP '2026-07-01' AS moment),
    /* models */
    SELECT * FROM judged
),
without_july AS (
    WITH individu AS (FROM individu WHERE date_trunc('month', _ingested_at) <> '2026-07-01'),
    dossier AS (FROM dossier WHERE date_trunc('month', _ingested_at) <> '2026-07-01'),
    permis AS (FROM permis WHERE date_trunc('month', _ingested_at) <> '2026-07-01'),
    prestation AS (FROM prestation WHERE date_trunc('month', _ingested_at) <> '2026-07-01'),
    /* models */
    SELECT * FROM judged
),
rolled_back AS (
    WITH prestation AS (FROM prestation WHERE _source_system <> 'postgres_src' OR _ingested_at::DATE <> '2026-02-10'),
    /* models */
    SELECT * FROM judged
),
steps AS (
    SELECT 0 AS step, * FROM first_build UNION ALL SELECT 1, * FROM without_july
    UNION ALL SELECT 2, * FROM judged UNION ALL SELECT 3, * FROM rolled_back
),
grouped AS (
    SELECT *, type_prestation = 'LOYER' AND numero_dossier IS NOT NULL AS is_rent,
        sum(montant_prestation) OVER (PARTITION BY step, mois, numero_individu) AS payee_total,
        count(*) FILTER (is_rent) OVER (PARTITION BY step, mois, numero_dossier) AS household_rents
    FROM steps
)
SELECT step, mois, count(*) AS n_payments,
    count(*) FILTER (true IN (
        NOT is_conforme_couverture, is_alerte_senior, is_alerte_lamal_age, is_verse_apres_deces, is_migrant_sans_permis
    )) AS n_alerts,
    count(DISTINCT [numero_individu]) AS n_payee_months,
    count(DISTINCT [numero_individu]) FILTER (payee_total > 5000) AS n_over_cap,
    count(DISTINCT numero_dossier) FILTER (household_rents > 1) AS n_double_rents,
    coalesce(sum(montant_prestation), 0)::DECIMAL(22, 2) AS total_amount,
    coalesce(sum(montant_prestation) FILTER (is_rent), 0)::DECIMAL(22, 2) AS rent_amount
FROM grouped
GROUP BY ALL
