WITH source_rows AS (
    SELECT 'individu' AS table_name, id::VARCHAR AS row_id, to_json(s) AS in_source FROM src_individu AS s
    UNION ALL
    SELECT 'prestation', id, to_json(s) FROM src_prestation AS s
),
bronze_rows AS (
    SELECT 'individu' AS table_name, id::VARCHAR AS row_id, to_json(arg_max(b, (_ingested_at, _batch_id))) AS in_bronze
    FROM individu AS b
    GROUP BY id
    UNION ALL
    SELECT 'prestation', id, to_json(p) FROM payments AS p
)
SELECT table_name, row_id,
    CASE WHEN in_bronze IS NULL THEN 'not_loaded' WHEN in_source IS NULL THEN 'deleted_at_source' ELSE 'outdated' END
        AS difference,
    string_agg(field, ',' ORDER BY place) FILTER (in_bronze IS NOT NULL AND in_source IS NOT NULL) AS changed_columns
FROM source_rows
FULL JOIN bronze_rows USING (table_name, row_id)
JOIN source_columns USING (table_name)
WHERE (in_source ->> field) IS DISTINCT FROM (in_bronze ->> field)
    AND (in_source IS NOT NULL OR table_name = 'individu')
GROUP BY ALL
