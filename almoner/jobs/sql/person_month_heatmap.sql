WITH months AS (
    SELECT numero_individu, unnest(generate_series(min(mois), max(mois), INTERVAL 1 MONTH))::DATE AS mois
    FROM payments
    WHERE numero_individu IS NOT NULL
    GROUP BY numero_individu
)
SELECT numero_individu, mois, coalesce(nb_versements, 0) AS nb_versements,
    coalesce(total_mensuel, 0)::DECIMAL(22, 2) AS total_mensuel
FROM months LEFT JOIN payee_months USING (numero_individu, mois)
