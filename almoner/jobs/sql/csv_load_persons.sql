SELECT fields[1]::BIGINT AS id, fields[2] AS numero_individu, fields[3] AS nom, fields[4] AS prenom,
    fields[5] AS email, fields[6] AS navs, fields[7] AS sexe, fields[8]::DATE AS date_naissance,
    fields[9]::DATE AS date_deces,
    fields[10]::TIMESTAMP AS _ingested_at, fields[11] AS _source_system, fields[12] AS _batch_id
FROM export_records
WHERE table_name = 'individu' AND is_good
