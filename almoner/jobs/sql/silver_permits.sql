SELECT
    md5(concat_ws('-',
        coalesce(numero_individu, '_null_'), coalesce(permis, '_null_'), coalesce(date_debut::VARCHAR, '_null_')
    )) AS sk_id,
    id, numero_individu, permis, date_debut, date_fin, date_fin_normalisee,
    date_fin_normalisee >= DATE '2026-10-01' AS is_actif, is_permis_valide, _ingested_at, _source_system, _batch_id
FROM permits
