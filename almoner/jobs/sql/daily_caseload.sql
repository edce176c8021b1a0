WITH held AS (
    SELECT date_jour, coverage.*
    FROM calendar JOIN coverage ON date_jour BETWEEN date_debut AND date_fin_normalisee
    WHERE numero_individu IS NOT NULL
),
counts AS (
    SELECT date_jour, count(DISTINCT numero_individu) AS n_covered,
        count(DISTINCT numero_individu) FILTER (source_couverture = 'dossier') AS n_members,
        count(DISTINCT numero_individu) FILTER (source_couverture = 'permis') AS n_holders,
        count(DISTINCT reference_couverture) FILTER (source_couverture = 'dossier') AS n_households
    FROM calendar LEFT JOIN held USING (date_jour)
    GROUP BY date_jour
)
SELECT date_jour, n_covered, n_covered - n_holders AS n_membership_only, n_covered - n_members AS n_permit_only,
    n_members + n_holders - n_covered AS n_both, n_households
FROM counts
