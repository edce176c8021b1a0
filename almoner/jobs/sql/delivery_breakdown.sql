SELECT table_name, n_rows, n_rows - n_deliveries AS n_copies, n_deliveries - n_versions AS n_redelivered,
    n_versions - n_current AS n_superseded, n_current
FROM (
    SELECT 'individu', count(*), count(DISTINCT (id, _batch_id)),
        count(DISTINCT (id, numero_individu, nom, prenom, email, navs, sexe, date_naissance, date_deces)),
        (SELECT count(*) FROM persons)
    FROM individu
    UNION ALL
    SELECT 'dossier', count(*), count(DISTINCT (id, _batch_id)),
        count(DISTINCT (id, numero_dossier, numero_individu, date_debut, date_fin)), (SELECT count(*) FROM memberships)
    FROM dossier
    UNION ALL
    SELECT 'permis', count(*), count(DISTINCT (id, _batch_id)),
        count(DISTINCT (id, numero_individu, p.permis, date_debut, date_fin)), (SELECT count(*) FROM permits)
    FROM permis AS p
    UNION ALL
    SELECT 'prestation', count(*), count(DISTINCT (id, _batch_id)),
        count(DISTINCT (
            id, numero_individu, type_prestation, montant_prestation,
            date_debut_prestation, date_fin_prestation, date_prestation
        )),
        count(DISTINCT id)
    FROM prestation
) AS t(table_name, n_rows, n_deliveries, n_versions, n_current)
