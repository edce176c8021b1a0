WITH deliveries AS (
    SELECT *,
        rank() OVER (PARTITION BY id ORDER BY _ingested_at, _batch_id) = 1 AS is_first,
        row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _batch_id DESC) = 1 AS is_current
    FROM prestation
)
SELECT _batch_id, min(_ingested_at) AS ingested_at, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
    count(DISTINCT id) FILTER (is_first) AS n_first,
    count(*) FILTER (is_current) AS n_current,
    coalesce(sum(montant_prestation) FILTER (is_current), 0)::DECIMAL(22, 2) AS current_amount
FROM deliveries
WHERE _source_system = 'postgres_src'
GROUP BY ALL
