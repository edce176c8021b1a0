WITH bronze_rows(table_name, content) AS (
    SELECT 'individu', to_json(t) FROM individu AS t
    UNION ALL SELECT 'dossier', to_json(t) FROM dossier AS t
    UNION ALL SELECT 'permis', to_json(t) FROM permis AS t
    UNION ALL SELECT 'prestation', to_json(t) FROM prestation AS t
),
declared_keys(table_name, test_name, column_name) AS (
    SELECT DISTINCT table_name, 'unique', 'id' FROM source_columns
    UNION ALL SELECT 'dossier', 'unique_combination', 'numero_dossier,numero_individu,date_debut'
    UNION ALL SELECT 'permis', 'unique_combination', 'numero_individu,permis,date_debut'
),
key_counts AS (
    SELECT table_name, test_name, column_name,
        [(content ->> field) FOR field IN string_split(column_name, ',')] AS key_values, count(*) AS n
    FROM declared_keys LEFT JOIN bronze_rows USING (table_name)
    GROUP BY ALL
)
SELECT *, n_failures = 0 AS passed
FROM (
    SELECT table_name, test_name, column_name, count(*) FILTER (n > 1) AS n_failures FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT table_name, 'not_null', field, count(content) FILTER ((content ->> field) IS NULL)
    FROM source_columns LEFT JOIN bronze_rows USING (table_name)
    GROUP BY table_name, field
)
