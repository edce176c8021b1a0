WITH cases(regle, numero_individu, amount) AS (
    SELECT 'RG_15', numero_individu, montant_prestation FROM facts WHERE is_montant_suspect
    UNION ALL SELECT 'RG_19', numero_individu, total_mensuel FROM payee_months WHERE total_mensuel > 5000
    UNION ALL SELECT 'RG_20', numero_individu, montant_prestation FROM facts WHERE is_alerte_senior
    UNION ALL SELECT 'RG_25', numero_individu, montant_prestation FROM facts WHERE is_alerte_lamal_age
    UNION ALL SELECT 'RG_26', numero_individu, montant_prestation FROM facts WHERE is_verse_apres_deces
    UNION ALL SELECT 'RG_27', numero_individu, montant_prestation FROM facts WHERE is_migrant_sans_permis
)
SELECT code AS regle, count(cases.regle) AS n_alerts, count(DISTINCT numero_individu) AS n_persons,
    coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount
FROM unnest(['RG_15', 'RG_19', 'RG_20', 'RG_25', 'RG_26', 'RG_27']) AS families(code)
LEFT JOIN cases ON cases.regle = code
GROUP BY code
