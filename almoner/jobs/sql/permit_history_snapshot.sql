WITH openings AS (
    SELECT * FROM permits_seen AS s
    QUALIFY (s.permis, date_debut, date_fin)
        IS DISTINCT FROM lag((s.permis, date_debut, date_fin)) OVER (PARTITION BY id ORDER BY taken_at)
)
SELECT md5(id || '-' || taken_at) AS scd_id, id, numero_individu, permis, date_debut, date_fin,
    taken_at AS valid_from, lead(taken_at) OVER (PARTITION BY id ORDER BY taken_at) AS valid_to
FROM openings
