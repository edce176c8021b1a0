WITH states AS (
    SELECT false AS is_after, type_prestation, montant_prestation FROM payments
    UNION ALL
    SELECT true, type_prestation, montant_prestation
    FROM prestation ANTI JOIN forget_requests USING (numero_individu)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT type_prestation, count(*) FILTER (NOT is_after) AS n_before, count(*) FILTER (is_after) AS n_after,
    coalesce(sum(montant_prestation) FILTER (NOT is_after), 0)::DECIMAL(22, 2) AS amount_before,
    coalesce(sum(montant_prestation) FILTER (is_after), 0)::DECIMAL(22, 2) AS amount_after
FROM states
GROUP BY ALL
