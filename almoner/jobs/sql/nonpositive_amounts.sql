SELECT id, numero_individu, type_prestation, montant_prestation, date_prestation,
    _ingested_at, _source_system, _batch_id
FROM payments
WHERE montant_prestation <= 0
