SELECT branch_name, observed_at, table_name, column_name, column_name = lower(column_name) AS is_blocking
FROM last_catalog
WHERE table_schema = 'gold' AND lower(column_name) IN ('nom', 'prenom', 'email', 'navs')
    AND regexp_full_match(column_name, '[A-Za-z]+')
