WITH first_table AS (
    WITH cutoff AS (SELECT TIMESTAMP '2026-07-01' AS moment),
    /* models */
    SELECT numero_individu, mois, count(*) AS n, sum(montant_prestation) AS amount FROM payments GROUP BY ALL
)
SELECT coalesce(b.numero_individu, a.numero_individu) AS numero_individu, coalesce(b.mois, a.mois) AS mois,
    CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.nb_versements IS NULL THEN 'deleted' ELSE 'updated' END AS change_kind,
    coalesce(b.nb_versements, 0) AS nb_versements, b.total_mensuel
FROM first_table AS a
FULL JOIN payee_months AS b
    ON a.numero_individu IS NOT DISTINCT FROM b.numero_individu AND a.mois IS NOT DISTINCT FROM b.mois
WHERE a.n IS DISTINCT FROM b.nb_versements OR a.amount IS DISTINCT FROM b.total_mensuel
