SELECT numero_individu, id, 'RG_06' AS regle, biography_fault AS reason FROM persons WHERE biography_fault IS NOT NULL
UNION ALL
SELECT numero_individu, id, 'RG_28', if(navs IS NULL, 'missing', 'malformed') FROM persons WHERE NOT is_navs_valide
