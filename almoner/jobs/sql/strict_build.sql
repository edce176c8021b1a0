WITH RECURSIVE dependencies AS (
    SELECT model, unnest(inputs) AS input FROM (VALUES
        ('stg_individu', ['individu']),
        ('stg_dossier', ['dossier']),
        ('stg_permis', ['permis']),
        ('stg_prestation', ['prestation']),
        ('stg_couverture_unifiee', ['stg_dossier', 'stg_permis']),
        ('fct_prestations', ['stg_individu', 'stg_dossier', 'stg_permis', 'stg_prestation', 'stg_couverture_unifiee']),
        ('agg_prestations_mensuelles', ['fct_prestations']),
        ('agg_loyers_dossier_mensuel', ['fct_prestations']),
        ('dim_calendrier', [NULL])
    ) AS t(model, inputs)
),
broken AS (
    SELECT table_name, string_agg(regle, ',' ORDER BY regle) AS codes
    FROM rule_failures
    WHERE blocks_when <> 'never' AND n_failures > 0
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'RG_30' FROM bronze_health WHERE n_rows < least_rows
),
skipped AS (
    SELECT model FROM dependencies WHERE input IN (SELECT table_name FROM broken)
    UNION
    SELECT d.model FROM dependencies AS d JOIN skipped AS s ON s.model = d.input
)
SELECT DISTINCT d.model AS table_name,
    CASE WHEN s.model IS NOT NULL THEN 'skipped' WHEN codes IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
    CASE WHEN s.model IS NULL THEN coalesce(codes, '') END AS failed_rules
FROM dependencies AS d
LEFT JOIN skipped AS s ON s.model = d.model
LEFT JOIN broken AS b ON b.table_name = d.model
