SELECT fields[1] AS id, fields[2] AS numero_individu, fields[3] AS type_prestation,
    fields[4]::DECIMAL(12, 2) AS montant_prestation, fields[5]::DATE AS date_debut_prestation,
    fields[6]::DATE AS date_fin_prestation, fields[7]::DATE AS date_prestation,
    fields[8]::TIMESTAMP AS _ingested_at, fields[9] AS _source_system, fields[10] AS _batch_id
FROM export_records
WHERE table_name = 'prestation' AND is_good
