SELECT p.id, p.numero_individu, p.date_prestation, p.snapshot_at, s.id AS permit_id, s.permis
FROM (
    SELECT *, (SELECT max(taken_at) FROM snapshots WHERE taken_at <= date_prestation) AS snapshot_at FROM payments
) AS p
LEFT JOIN permits_seen AS s
    ON s.taken_at = p.snapshot_at AND s.numero_individu = p.numero_individu
    AND p.date_prestation BETWEEN s.date_debut AND coalesce(s.date_fin, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.date_debut DESC, s.id DESC) = 1
