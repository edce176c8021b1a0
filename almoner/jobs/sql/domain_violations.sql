SELECT 'RG_09' AS regle, permis AS valeur_hors_domaine, count(*) AS n_rows
FROM permits WHERE NOT is_permis_valide GROUP BY ALL
UNION ALL
SELECT 'RG_10', type_prestation, count(*) FROM payments WHERE NOT is_type_valide GROUP BY ALL
