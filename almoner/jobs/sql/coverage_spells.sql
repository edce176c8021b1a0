WITH periods AS (
    SELECT * FROM coverage WHERE numero_individu IS NOT NULL AND date_debut <= date_fin_normalisee
),
starts AS (
    SELECT DISTINCT numero_individu, date_debut AS spell_start
    FROM periods AS p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods AS q
        WHERE q.numero_individu = p.numero_individu AND p.date_debut - 1 BETWEEN q.date_debut AND q.date_fin_normalisee
    )
),
spells AS (
    SELECT p.numero_individu, spell_start, max(date_fin_normalisee) AS spell_end, count(*) AS n_periods
    FROM periods AS p ASOF JOIN starts AS s ON s.numero_individu = p.numero_individu AND p.date_debut >= s.spell_start
    GROUP BY ALL
)
SELECT numero_individu, (row_number() OVER in_time)::INT AS spell_no, spell_start, spell_end, n_periods,
    (spell_start - lag(spell_end) OVER in_time - 1)::INT AS gap_days_before
FROM spells
WINDOW in_time AS (PARTITION BY numero_individu ORDER BY spell_start)
