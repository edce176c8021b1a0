SELECT id, numero_dossier, mois, numero_individu, date_prestation, montant_prestation,
    (row_number() OVER paid)::INT AS rent_rank,
    count(*) OVER (PARTITION BY numero_dossier, mois) AS nb_loyers_du_mois,
    first_value(id) OVER paid AS first_id,
    numero_individu = first_value(numero_individu) OVER paid AS same_payee
FROM judged
WHERE type_prestation = 'LOYER' AND numero_dossier IS NOT NULL
WINDOW paid AS (PARTITION BY numero_dossier, mois ORDER BY date_prestation, id)
QUALIFY nb_loyers_du_mois > 1
