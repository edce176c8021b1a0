WITH cells AS (
    SELECT numero_individu, mois, type_prestation, sum(montant_prestation) AS amount
    FROM payments
    WHERE numero_individu IS NOT NULL AND mois IS NOT NULL
    GROUP BY ALL
)
SELECT contract_version, 'mnt_' || type_prestation AS column_name,
    (SELECT count(DISTINCT (numero_individu, mois)) FROM cells) AS n_rows,
    count(*) FILTER (amount <> 0) AS n_nonzero, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS column_total
FROM contract_types LEFT JOIN cells USING (type_prestation)
GROUP BY contract_version, type_prestation
