SELECT regle, mois, count(*) AS nb_anomalies, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM (
    SELECT 'RG_10' AS regle, mois, montant_prestation AS amount FROM judged WHERE NOT is_type_valide
    UNION ALL SELECT 'RG_14', mois, montant_prestation FROM judged WHERE montant_prestation <= 0
    UNION ALL SELECT 'RG_15', mois, montant_prestation FROM judged WHERE is_montant_suspect
    UNION ALL SELECT 'RG_16', mois, sum(montant_prestation)
        FROM judged WHERE type_prestation = 'FORFAIT_ENTRETIEN' GROUP BY numero_individu, mois HAVING count(*) > 1
    UNION ALL SELECT 'RG_17', mois, total_loyer FROM household_months WHERE nb_loyers_du_mois > 1
    UNION ALL SELECT 'RG_18', mois, montant_prestation FROM judged WHERE NOT is_conforme_couverture
    UNION ALL SELECT 'RG_19', mois, total_mensuel FROM payee_months WHERE total_mensuel > 5000
    UNION ALL SELECT 'RG_20', mois, montant_prestation FROM judged WHERE is_alerte_senior
    UNION ALL SELECT 'RG_25', mois, montant_prestation FROM judged WHERE is_alerte_lamal_age
    UNION ALL SELECT 'RG_26', mois, montant_prestation FROM judged WHERE is_verse_apres_deces
    UNION ALL SELECT 'RG_27', mois, montant_prestation FROM judged WHERE is_migrant_sans_permis
)
GROUP BY ALL
