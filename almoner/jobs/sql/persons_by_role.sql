SELECT 'dpo' AS role_courant, numero_individu, nom, prenom, email, navs, date_naissance, is_navs_valide FROM persons
UNION ALL
SELECT 'analyste_bi', numero_individu, 'MASQUÉ', 'MASQUÉ', 'MASQUÉ', 'MASQUÉ', date_naissance, is_navs_valide
FROM persons
