WITH answered AS (
    SELECT r.*, (
        SELECT min(completed_at) FROM forget_completions AS c
        WHERE c.numero_individu = r.numero_individu AND completed_at BETWEEN requested_at AND TIMESTAMP '2026-10-01'
    ) AS completed_at
    FROM forget_requests AS r
    WHERE requested_at <= TIMESTAMP '2026-10-01'
)
SELECT *, (coalesce(completed_at::DATE, DATE '2026-10-01') - requested_at::DATE)::INT AS days_open,
    CASE
        WHEN numero_individu IS NULL THEN 'unidentified'
        WHEN completed_at IS NULL THEN if(days_open > 30, 'overdue', 'pending')
        ELSE if(days_open > 30, 'late', 'on_time')
    END AS status
FROM answered
