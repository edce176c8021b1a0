WITH breakdown AS (
    SELECT numero_individu, mois, map(list(kind), list(amount)) AS by_type
    FROM (
        SELECT numero_individu, mois, kind,
            sum(if(type_prestation = kind, montant_prestation, 0))::DECIMAL(22, 2) AS amount
        FROM (SELECT *, unnest((SELECT list(kind) FROM lawful_types)) AS kind FROM payments)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT m.*, total_mensuel > 5000 AS is_plafond_mensuel_depasse,
    by_type['FORFAIT_ENTRETIEN'] AS mnt_forfait_entretien,
    by_type['FORFAIT_INTEGRATION'] AS mnt_forfait_integration,
    by_type['LOYER'] AS mnt_loyer,
    by_type['PRIME_LAMAL'] AS mnt_prime_lamal,
    by_type['AIDE_URGENCE'] AS mnt_aide_urgence,
    by_type['AVANCE_RENTE'] AS mnt_avance_rente,
    by_type['AIDE_EXCEPTIONNELLE'] AS mnt_aide_exceptionnelle,
    by_type['AIDE_MATERIELLE'] AS mnt_aide_materielle,
    by_type['FORFAIT_ETSP'] AS mnt_forfait_etsp
FROM payee_months AS m LEFT JOIN breakdown USING (numero_individu, mois)
