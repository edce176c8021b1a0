WITH released AS (
    WITH cutoff AS (SELECT TIMESTAMP '2026-07-01' AS moment),
    /* models */
    SELECT pk_prestation, to_json(f) AS old_row FROM facts AS f
)
SELECT pk_prestation,
    CASE WHEN old_row IS NULL THEN 'added' WHEN new_row IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(
        [field FOR field IN json_keys(new_row) IF (old_row ->> field) IS DISTINCT FROM (new_row ->> field)], ','
    ) END AS changed_columns
FROM released FULL JOIN (SELECT pk_prestation, to_json(f) AS new_row FROM facts AS f) USING (pk_prestation)
WHERE old_row IS DISTINCT FROM new_row
