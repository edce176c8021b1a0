WITH changes AS (
    SELECT m.*, t.*, i.id IS NOT NULL AS is_known, i.date_deces,
        coalesce((
            SELECT list(source_couverture) FROM coverage AS c
            WHERE c.numero_individu = m.numero_individu
                AND m.date_prestation BETWEEN c.date_debut AND c.date_fin_normalisee
        ), []) AS covers
    FROM payment_messages AS m
    LEFT JOIN lawful_types AS t ON t.kind = m.type_prestation
    LEFT JOIN persons AS i ON i.numero_individu = m.numero_individu
)
SELECT msg_partition, msg_offset, regle, id, numero_individu, montant_prestation
FROM changes, LATERAL (VALUES
    ('RG_10', type_prestation IS NOT NULL AND kind IS NULL),
    ('RG_14', montant_prestation <= 0),
    ('RG_15', montant_prestation > cap),
    ('RG_18', len(covers) = 0),
    ('RG_23', NOT is_known),
    ('RG_26', date_prestation > date_deces),
    ('RG_27', for_migrants AND NOT list_contains(covers, 'permis'))
) AS verdicts(regle, is_broken)
WHERE is_broken
