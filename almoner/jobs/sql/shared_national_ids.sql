SELECT numero_individu, min(numero_individu) OVER holders AS group_first, count(*) OVER holders AS group_size,
    count(date_naissance) OVER (PARTITION BY navs, date_naissance) = count(*) OVER holders AS same_birth
FROM persons
WHERE is_navs_valide AND numero_individu IS NOT NULL
WINDOW holders AS (PARTITION BY navs)
QUALIFY group_size > 1
