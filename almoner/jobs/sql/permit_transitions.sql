WITH steps AS (
    SELECT numero_individu, permis AS from_permis, date_fin_normalisee AS ends,
        lead(permis) OVER in_time AS to_permis, lead(date_debut) OVER in_time AS next_starts
    FROM permits
    WHERE is_permis_valide AND numero_individu IS NOT NULL AND date_debut IS NOT NULL
    WINDOW in_time AS (PARTITION BY numero_individu ORDER BY date_debut, permis)
)
SELECT from_permis, to_permis, count(*) AS n_transitions, count(DISTINCT numero_individu) AS n_persons,
    count(*) FILTER (next_starts <= ends) AS n_overlapping,
    count(*) FILTER (next_starts = ends + 1) AS n_seamless,
    count(*) FILTER (next_starts > ends + 1) AS n_with_gap,
    coalesce(sum(next_starts - ends - 1) FILTER (next_starts > ends + 1), 0)::BIGINT AS gap_days
FROM steps
WHERE to_permis IS NOT NULL
GROUP BY ALL
