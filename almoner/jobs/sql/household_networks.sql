WITH RECURSIVE members AS (
    SELECT DISTINCT numero_dossier, numero_individu
    FROM memberships
    WHERE numero_dossier IS NOT NULL AND numero_individu IS NOT NULL
),
connected(numero_dossier, other) AS (
    SELECT numero_dossier, numero_dossier FROM members
    UNION
    SELECT c.numero_dossier, b.numero_dossier
    FROM connected AS c
    JOIN members AS a ON a.numero_dossier = c.other
    JOIN members AS b ON b.numero_individu = a.numero_individu
)
SELECT c.numero_dossier, min(other) AS network_id, count(DISTINCT other) AS n_households,
    count(DISTINCT numero_individu) AS n_persons
FROM connected AS c JOIN members AS m ON m.numero_dossier = c.other
GROUP BY c.numero_dossier
