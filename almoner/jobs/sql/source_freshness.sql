SELECT table_name, last_ingested_at,
    (epoch_us(TIMESTAMP '2026-10-01') - epoch_us(last_ingested_at)) / 1e6 / 3600 AS age_hours,
    CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM bronze_health
