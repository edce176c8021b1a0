WITH days AS (
    SELECT unnest(generate_series(min(_ingested_at)::DATE, max(_ingested_at)::DATE, INTERVAL 1 DAY))::DATE AS jour
    FROM payments
),
counts AS (
    SELECT jour, count(id) AS n_rows FROM days LEFT JOIN payments ON _ingested_at::DATE = jour GROUP BY jour
),
histories AS (
    SELECT *,
        CASE WHEN count(*) OVER history >= 7 THEN avg(n_rows) OVER history END AS mean_before,
        CASE WHEN count(*) OVER history >= 7 THEN stddev_samp(n_rows) OVER history END AS stddev_before
    FROM counts
    WINDOW history AS (ORDER BY jour ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT *, (n_rows - mean_before) / nullif(stddev_before, 0) AS z_score,
    coalesce(abs(z_score) > 3, n_rows <> mean_before, false) AS is_anomaly
FROM histories
