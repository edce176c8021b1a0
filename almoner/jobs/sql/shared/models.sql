-- Current rows of bronze as of the cutoff, and the fact table built from them.
lawful_types AS (
    SELECT * FROM (VALUES
        ('FORFAIT_ENTRETIEN', 1800, false),
        ('FORFAIT_INTEGRATION', NULL, true),
        ('LOYER', 2500, false),
        ('PRIME_LAMAL', NULL, false),
        ('AIDE_URGENCE', 100, true),
        ('AVANCE_RENTE', 3500, false),
        ('AIDE_EXCEPTIONNELLE', NULL, false),
        ('AIDE_MATERIELLE', NULL, false),
        ('FORFAIT_ETSP', NULL, true)
    ) AS t(kind, cap, for_migrants)
),
calendar AS (
    SELECT day::DATE AS date_jour,
        string_split('Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre', ' ')
            [month(day)] AS nom_mois
    FROM generate_series(DATE '2020-01-01', DATE '2026-10-01', INTERVAL 1 DAY) AS t(day)
),
persons AS (
    SELECT *,
        date_part('year', age(DATE '2026-10-01', date_naissance))::INT AS age_calcule,
        CASE
            WHEN date_deces < date_naissance THEN 'death_before_birth'
            WHEN date_naissance > DATE '2026-10-01' THEN 'born_in_future'
            WHEN date_naissance < DATE '1900-01-01' THEN 'born_too_early'
        END AS biography_fault,
        coalesce(regexp_full_match(navs, '756\.[0-9]{4}\.[0-9]{4}\.[0-9]{2}'), false) AS is_navs_valide
    FROM individu
    WHERE _ingested_at < (SELECT moment FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY numero_individu ORDER BY _ingested_at DESC, id DESC, _batch_id DESC) = 1
),
memberships AS (
    SELECT *, coalesce(date_fin, DATE '9999-12-31') AS date_fin_normalisee
    FROM dossier
    WHERE _ingested_at < (SELECT moment FROM cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY numero_dossier, numero_individu, date_debut ORDER BY _ingested_at DESC, id DESC, _batch_id DESC
    ) = 1
),
permits AS (
    SELECT *,
        coalesce(date_fin, DATE '9999-12-31') AS date_fin_normalisee,
        p.permis IN ('B', 'C', 'F', 'N', 'S', 'L') AS is_permis_valide
    FROM permis AS p
    WHERE _ingested_at < (SELECT moment FROM cutoff)
    QUALIFY row_number() OVER (
        PARTITION BY numero_individu, p.permis, date_debut ORDER BY _ingested_at DESC, id DESC, _batch_id DESC
    ) = 1
),
payments AS (
    SELECT p.*,
        date_trunc('month', date_prestation)::DATE AS mois,
        CASE WHEN type_prestation IS NOT NULL THEN t.kind IS NOT NULL END AS is_type_valide,
        CASE WHEN type_prestation IS NOT NULL THEN coalesce(t.for_migrants, false) END AS for_migrants,
        coalesce(montant_prestation > t.cap, false) AS is_montant_suspect,
        greatest(date_fin_prestation - date_debut_prestation + 1, 1) AS n_days,
        (montant_prestation * 100)::BIGINT AS cents,
        (sign(cents) * ((2 * abs(cents) + n_days) // (2 * n_days)) * 0.01)::DECIMAL(12, 2) AS montant_par_jour
    FROM prestation AS p
    LEFT JOIN lawful_types AS t ON t.kind = p.type_prestation
    WHERE _ingested_at < (SELECT moment FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
),
coverage AS (
    SELECT numero_individu, 'dossier' AS source_couverture, numero_dossier AS reference_couverture,
        date_debut, date_fin_normalisee
    FROM memberships
    UNION ALL
    SELECT numero_individu, 'permis', permis, date_debut, date_fin_normalisee FROM permits WHERE is_permis_valide
),
cover_of_payments AS (
    SELECT p.id,
        bool_or(source_couverture = 'permis') AS has_permit,
        first(reference_couverture ORDER BY date_debut DESC, reference_couverture NULLS LAST)
            FILTER (source_couverture = 'dossier') AS household
    FROM payments AS p
    JOIN coverage AS c USING (numero_individu)
    WHERE p.date_prestation BETWEEN c.date_debut AND c.date_fin_normalisee
    GROUP BY p.id
),
judged AS (
    SELECT p.*,
        c.household AS numero_dossier,
        coalesce(c.has_permit, false) AS holds_permit,
        c.id IS NOT NULL AS is_conforme_couverture,
        (type_prestation = 'FORFAIT_ENTRETIEN' AND age_calcule >= 65) IS TRUE AS is_alerte_senior,
        (type_prestation = 'PRIME_LAMAL' AND year(age(date_prestation, date_naissance)) NOT BETWEEN 18 AND 25)
            IS TRUE AS is_alerte_lamal_age,
        (date_prestation > date_deces) IS TRUE AS is_verse_apres_deces,
        for_migrants AND NOT holds_permit AS is_migrant_sans_permis
    FROM payments AS p
    LEFT JOIN cover_of_payments AS c ON c.id = p.id
    LEFT JOIN persons AS i ON i.numero_individu = p.numero_individu
),
facts AS (
    SELECT md5(id || '-' || coalesce(numero_individu, '_null_')) AS pk_prestation,
        numero_individu, type_prestation, montant_prestation, date_debut_prestation, date_fin_prestation,
        date_prestation, numero_dossier, montant_par_jour, is_conforme_couverture, is_alerte_senior,
        is_alerte_lamal_age, is_verse_apres_deces, is_migrant_sans_permis, is_type_valide, is_montant_suspect
    FROM judged
)
