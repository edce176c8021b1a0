WITH rents AS (
    SELECT p.id, numero_individu, m.numero_dossier, montant_prestation, date_prestation
    FROM payments AS p JOIN memberships AS m USING (numero_individu)
    WHERE type_prestation = 'LOYER' AND m.date_debut <= p.date_prestation
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY m.date_debut DESC, m.numero_dossier NULLS LAST) = 1
)
SELECT rents.*, closed_on, (date_prestation - closed_on)::INT AS days_after
FROM rents
JOIN (SELECT numero_dossier, max(date_fin_normalisee) AS closed_on FROM memberships GROUP BY ALL) USING (numero_dossier)
WHERE date_prestation > closed_on
