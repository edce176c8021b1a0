SELECT numero_individu, count(*) AS n_requests, min(requested_at) AS first_requested_at,
    (SELECT count(*) FROM individu AS t WHERE t.numero_individu = r.numero_individu) AS n_individu,
    (SELECT count(*) FROM dossier AS t WHERE t.numero_individu = r.numero_individu) AS n_dossier,
    (SELECT count(*) FROM permis AS t WHERE t.numero_individu = r.numero_individu) AS n_permis,
    (SELECT count(*) FROM prestation AS t WHERE t.numero_individu = r.numero_individu) AS n_prestation,
    0::BIGINT AS n_left
FROM forget_requests AS r
WHERE numero_individu IS NOT NULL
GROUP BY numero_individu
