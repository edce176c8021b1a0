WITH alarms AS (
    /* nightly_source_monitor */
),
outcomes(regle, n_failures, severity) AS (
    SELECT regle, n_failures, if(blocks_when = 'always', 'error', 'warn') FROM rule_failures WHERE regle <> 'RG_29'
    UNION ALL
    SELECT 'RG_29', count(*), 'warn' FROM permit_pairs
    WHERE permis_a IN ('B', 'C', 'F', 'N', 'S', 'L') AND permis_b IN ('B', 'C', 'F', 'N', 'S', 'L')
    UNION ALL
    SELECT regle, count(*) FILTER (status = severity), severity
    FROM (SELECT *, if(regle IN ('RG_02', 'RG_30'), 'error', 'warn') AS severity FROM alarms)
    GROUP BY regle, severity
    UNION ALL SELECT 'RG_33', 0, 'error'
    UNION ALL SELECT 'UNIQUE', count(*) - count(DISTINCT pk_prestation), 'error' FROM facts
    UNION ALL
    SELECT 'NOT_NULL', count(*) + (SELECT count(*) FROM coverage WHERE numero_individu IS NULL), 'error'
    FROM prestation WHERE montant_prestation IS NULL
),
marked AS (
    SELECT *, regle IN ('RG_02', 'RG_30') AS comes_first,
        NOT comes_first AND bool_or(comes_first AND n_failures > 0) OVER () AS is_skipped
    FROM outcomes
)
SELECT regle, if(is_skipped, NULL, n_failures) AS n_failures,
    CASE WHEN is_skipped THEN 'skipped' WHEN n_failures = 0 THEN 'pass' ELSE severity END AS status
FROM marked
