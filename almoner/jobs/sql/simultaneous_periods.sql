SELECT table_name, numero_individu, date_debut, count(*) AS n_periods
FROM (
    SELECT 'dossier' AS table_name, * FROM memberships
    UNION ALL BY NAME
    SELECT 'permis' AS table_name, * FROM permits
)
WHERE numero_individu IS NOT NULL AND date_debut <= date_fin_normalisee
GROUP BY ALL
HAVING n_periods > 1
