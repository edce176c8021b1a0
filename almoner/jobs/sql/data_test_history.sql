WITH outcomes AS (
    SELECT entry.node AS node, executed_at, invocation_id,
        arg_max(entry.status, list_position(['pass', 'warn', 'fail'], entry.status)) AS status
    FROM (SELECT executed_at, invocation_id, unnest(results) AS entry FROM run_events)
    WHERE starts_with(entry.node, 'test.') AND entry.status IN ('pass', 'warn', 'fail')
    GROUP BY ALL
)
SELECT node,
    count(*) FILTER (status = 'pass') AS n_pass,
    count(*) FILTER (status = 'warn') AS n_warn,
    count(*) FILTER (status = 'fail') AS n_fail,
    last(status ORDER BY executed_at, invocation_id) AS last_status,
    max(executed_at) AS last_executed_at,
    coalesce(list_position(list(status ORDER BY executed_at DESC, invocation_id DESC), 'pass') - 1, count(*))
        AS failing_streak
FROM outcomes
GROUP BY node
