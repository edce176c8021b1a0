SELECT date_jour, count(id) AS n_running, coalesce(sum(montant_par_jour), 0)::DECIMAL(22, 2) AS accrued_cost
FROM calendar
LEFT JOIN payments ON date_jour >= date_debut_prestation AND date_jour < date_debut_prestation + n_days::INT
GROUP BY date_jour
