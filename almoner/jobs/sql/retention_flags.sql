SELECT id, numero_individu, montant_prestation, date_prestation,
    date_prestation < DATE '2016-10-01' AS is_hors_retention
FROM payments
