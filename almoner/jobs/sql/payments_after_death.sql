SELECT numero_individu, date_deces, count(*) AS n_payments, sum(montant_prestation)::DECIMAL(22, 2) AS total_amount,
    min(date_prestation) AS first_paid, max(date_prestation) AS last_paid,
    max(date_prestation - date_deces)::INT AS days_paid_on
FROM payments JOIN persons USING (numero_individu)
WHERE date_prestation > date_deces
GROUP BY ALL
