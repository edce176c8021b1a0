SELECT
    md5(concat_ws('-',
        coalesce(numero_dossier, '_null_'), coalesce(numero_individu, '_null_'), coalesce(date_debut::VARCHAR, '_null_')
    )) AS sk_id,
    id, numero_dossier, numero_individu, date_debut, date_fin, date_fin_normalisee,
    date_fin_normalisee >= DATE '2026-10-01' AS is_actif, _ingested_at, _source_system, _batch_id
FROM memberships
