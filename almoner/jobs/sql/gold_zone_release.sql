WITH earlier AS (
    WITH cutoff AS (SELECT TIMESTAMP '2026-07-01' AS moment),
    /* models */
    SELECT * FROM judged
),
releases AS (
    SELECT false AS published, * FROM earlier UNION ALL SELECT true, * FROM judged
),
attempts(attempt, run_mode, published) AS (
    SELECT 1, 'strict', sum(n_failures) = 0 FROM rule_failures WHERE blocks_when <> 'never'
    UNION ALL
    SELECT 2, 'warn', sum(n_failures) = 0 FROM rule_failures WHERE blocks_when = 'always'
),
months AS (
    SELECT attempts.*, date_trunc('month', date_jour)::DATE AS mois, nom_mois, count(*) AS n_days
    FROM attempts JOIN calendar ON published OR date_jour <= '2026-07-01'
    GROUP BY ALL
)
SELECT months.*, count(id) AS n_payments,
    coalesce(sum(montant_prestation), 0)::DECIMAL(22, 2) AS fact_amount,
    coalesce(sum(montant_prestation), 0)::DECIMAL(22, 2) AS monthly_amount,
    coalesce(sum(montant_prestation) FILTER (type_prestation = 'LOYER' AND numero_dossier IS NOT NULL), 0)
        ::DECIMAL(22, 2) AS rent_amount
FROM months LEFT JOIN releases USING (published, mois)
GROUP BY ALL
