SELECT * EXCLUDE (msg_partition, msg_offset), true AS from_stream
FROM payment_messages
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, msg_partition DESC, msg_offset DESC) = 1
UNION ALL
SELECT id, numero_individu, type_prestation, montant_prestation, date_debut_prestation, date_fin_prestation,
    date_prestation, _ingested_at, false
FROM payments ANTI JOIN payment_messages USING (id)
