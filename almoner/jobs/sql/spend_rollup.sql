SELECT grain,
    CASE grain
        WHEN 'month' THEN mois
        WHEN 'quarter' THEN date_trunc('quarter', mois)::DATE
        WHEN 'year' THEN date_trunc('year', mois)::DATE
    END AS period_start,
    type_group, count(*) AS nb_versements, count(*) FILTER (isodow(date_prestation) > 5) AS nb_weekend,
    count(DISTINCT numero_individu) AS nb_individus, sum(montant_prestation)::DECIMAL(22, 2) AS total_verse
FROM (
    SELECT *, unnest(['month', 'quarter', 'year', 'total']) AS grain
    FROM (SELECT *, unnest([if(is_type_valide, type_prestation, 'OTHER'), 'ALL']) AS type_group FROM payments)
)
WHERE mois IS NOT NULL OR grain = 'total'
GROUP BY ALL
