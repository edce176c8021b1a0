SELECT mois, type_prestation, count(*) AS nb_versements, count(DISTINCT numero_individu) AS nb_individus,
    sum(montant_prestation)::DECIMAL(22, 2) AS total_verse
FROM payments
GROUP BY ALL
