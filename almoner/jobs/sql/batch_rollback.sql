WITH fallbacks AS (
    SELECT * FROM prestation
    WHERE NOT (_source_system = 'postgres_src' AND _ingested_at::DATE = DATE '2026-02-10')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT o.id,
    CASE
        WHEN n.id IS NULL THEN 'removed'
        WHEN (o.numero_individu, o.type_prestation, o.montant_prestation,
                o.date_debut_prestation, o.date_fin_prestation, o.date_prestation)
            IS NOT DISTINCT FROM (n.numero_individu, n.type_prestation, n.montant_prestation,
                n.date_debut_prestation, n.date_fin_prestation, n.date_prestation) THEN 'unchanged'
        ELSE 'reverted'
    END AS outcome,
    o._batch_id AS removed_batch_id, o.montant_prestation AS old_amount,
    n._batch_id AS new_batch_id, n.montant_prestation AS new_amount
FROM payments AS o LEFT JOIN fallbacks AS n ON n.id = o.id
WHERE o._source_system = 'postgres_src' AND o._ingested_at::DATE = DATE '2026-02-10'
