SELECT numero_individu, place, count(*) AS n_rows
FROM (
    SELECT numero_individu, 'src_individu' AS place FROM src_individu
    UNION ALL
    SELECT numero_individu, 'src_prestation' FROM src_prestation
    UNION ALL
    SELECT image ->> 'numero_individu', 'cdc_messages' FROM images
    WHERE json_type(image, '$.numero_individu') = 'VARCHAR'
)
WHERE numero_individu IN (SELECT numero_individu FROM forget_requests)
GROUP BY ALL
