SELECT *, bool_or(status = 'error') OVER (PARTITION BY run_mode) AS run_blocked
FROM (
    SELECT run_mode, regle, if(blocks_when IN ('always', run_mode), 'error', 'warn') AS severity, n_failures,
        if(n_failures = 0, 'pass', severity) AS status
    FROM (SELECT *, unnest(['warn', 'strict']) AS run_mode FROM rule_failures)
)
