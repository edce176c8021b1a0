WITH runs AS (
    SELECT run_at, (
        SELECT count(*) FROM bronze_health WHERE (last_ingested_at >= run_at - INTERVAL 72 HOUR) IS NOT TRUE
    ) AS n_stale
    FROM (VALUES (TIMESTAMP '2026-10-01'), (TIMESTAMP '2026-10-05')) AS t(run_at)
)
SELECT run_at, 'freshness' AS task, if(n_stale > 0, 'failed', 'success') AS status, n_stale AS measure FROM runs
UNION ALL
SELECT run_at, task, if(n_stale > 0, 'skipped', status), if(n_stale > 0, NULL, measure)
FROM runs, LATERAL (
    SELECT 'build', 'success', count(*) FROM facts
    UNION ALL
    SELECT 'snapshot', 'success', count(DISTINCT id) FROM permis
    UNION ALL
    SELECT 'tests', if((SELECT is_excessive FROM reconciliation), 'failed', 'success'), sum(n_failures)::BIGINT
    FROM rule_failures
    WHERE regle IN ('RG_13', 'RG_16', 'RG_23', 'RG_29')
) AS tasks(task, status, measure)
