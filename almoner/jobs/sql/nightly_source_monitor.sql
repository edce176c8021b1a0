WITH volumes AS (
    SELECT days_ago, (SELECT count(*) FROM payments WHERE _ingested_at::DATE = DATE '2026-09-30' - days_ago::INT) AS n
    FROM range(15) AS t(days_ago)
)
SELECT 'RG_02' AS regle, table_name, floor(hours)::BIGINT AS observed,
    CASE WHEN hours IS NULL OR hours > 72 THEN 'error' WHEN hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, epoch(TIMESTAMP '2026-10-01' - last_ingested_at) / 3600 AS hours FROM bronze_health)
UNION ALL
SELECT 'RG_30', table_name, n_rows, if(n_rows < least_rows, 'error', 'pass') FROM bronze_health
UNION ALL
SELECT 'RG_31', 'prestation', max(n) FILTER (days_ago = 0) AS observed,
    if(abs(observed - avg(n) FILTER (days_ago > 0)) > 3 * stddev_samp(n) FILTER (days_ago > 0), 'warn', 'pass')
FROM volumes
UNION ALL
SELECT 'RG_32', 'prestation', count(*), if(count(*) > 0, 'warn', 'pass')
FROM bronze_drift SEMI JOIN last_catalog USING (branch_name, observed_at)
WHERE branch_name = 'main' AND table_name = 'prestation'
