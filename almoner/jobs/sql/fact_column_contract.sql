WITH promised AS (
    SELECT unnest(names) AS column_name, expected_type FROM (VALUES
        ('text', ['pk_prestation', 'numero_individu', 'type_prestation', 'numero_dossier']),
        ('numeric', ['montant_prestation', 'montant_par_jour']),
        ('date', ['date_debut_prestation', 'date_fin_prestation', 'date_prestation']),
        ('boolean', ['is_conforme_couverture', 'is_alerte_senior', 'is_alerte_lamal_age', 'is_verse_apres_deces',
            'is_migrant_sans_permis', 'is_type_valide', 'is_montant_suspect'])
    ) AS t(expected_type, names)
)
SELECT branch_name, column_name,
    CASE WHEN data_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected' ELSE 'wrong_type' END
        AS problem,
    expected_type, data_type AS actual_type
FROM (SELECT *, unnest((SELECT list(DISTINCT branch_name) FROM last_catalog)) AS branch_name FROM promised)
FULL JOIN (SELECT * FROM last_catalog WHERE table_schema = 'gold' AND table_name = 'fct_prestations')
    USING (branch_name, column_name)
WHERE expected_type IS DISTINCT FROM data_type
