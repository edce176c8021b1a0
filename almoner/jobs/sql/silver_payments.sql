SELECT md5(id) AS sk_id, id, numero_individu, type_prestation, montant_prestation, date_debut_prestation,
    date_fin_prestation, date_prestation, is_type_valide, is_montant_suspect, _ingested_at, _source_system, _batch_id
FROM payments
