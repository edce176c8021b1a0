SELECT date_jour, year(date_jour)::INT AS annee, quarter(date_jour)::INT AS trimestre, month(date_jour)::INT AS mois,
    nom_mois, isodow(date_jour)::INT AS jour_semaine_iso, isodow(date_jour) > 5 AS is_weekend,
    date_trunc('month', date_jour)::DATE AS premier_jour_mois,
    count(id) AS nb_versements, coalesce(sum(montant_prestation), 0)::DECIMAL(22, 2) AS total_verse
FROM calendar LEFT JOIN payments ON date_prestation = date_jour
GROUP BY date_jour, nom_mois
