SELECT numero_dossier, count(DISTINCT numero_individu) AS nb_membres
FROM memberships
WHERE numero_dossier IS NOT NULL
GROUP BY ALL
ORDER BY nb_membres DESC, numero_dossier
LIMIT 1
