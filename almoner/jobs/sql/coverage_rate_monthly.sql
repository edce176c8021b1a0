SELECT mois, count(*) AS nb_versements, count(*) FILTER (is_conforme_couverture) AS nb_conformes,
    nb_conformes / nb_versements AS taux_conformite,
    coalesce(sum(montant_prestation) FILTER (NOT is_conforme_couverture), 0)::DECIMAL(22, 2) AS montant_non_couvert
FROM judged
GROUP BY mois
