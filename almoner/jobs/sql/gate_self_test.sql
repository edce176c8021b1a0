SELECT regle, n_failures > 0 AS fired,
    bool_or(n_failures > 0) OVER () AS strict_fails, bool_and(n_failures > 0) OVER () AS self_test_passed
FROM rule_failures
WHERE blocks_when = 'strict'
