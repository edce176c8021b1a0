SELECT md5(coalesce(numero_individu, '_null_')) AS sk_id, id, numero_individu,
    'MASQUÉ' AS nom, 'MASQUÉ' AS prenom, 'MASQUÉ' AS email, 'MASQUÉ' AS navs, date_naissance, date_deces,
    coalesce(MAP {'H': 'Homme', 'F': 'Femme', 'X': 'Non binaire'}[sexe], 'Non spécifié') AS sexe_normalise,
    age_calcule, biography_fault IS NULL AS is_dates_coherentes, is_navs_valide,
    _ingested_at, _source_system, _batch_id
FROM persons
