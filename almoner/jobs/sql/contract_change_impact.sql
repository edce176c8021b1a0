WITH verdicts AS (
    SELECT p.id, p.contract_version,
        p.type_prestation IS NOT NULL AND c.type_prestation IS NULL AS is_invalid,
        (montant_prestation > plafond) IS TRUE AS is_suspect,
        (reserve_migrants AND NOT holds_permit) IS TRUE AS lacks_permit
    FROM (
        SELECT *, unnest((SELECT list_distinct(list(contract_version) || [1]) FROM contract_types)) AS contract_version
        FROM judged
    ) AS p
    LEFT JOIN contract_types AS c ON c.contract_version = p.contract_version AND c.type_prestation = p.type_prestation
)
SELECT versions.contract_version,
    count(*) FILTER (v.is_invalid) AS n_invalid,
    count(*) FILTER (v.is_suspect) AS n_suspect,
    count(*) FILTER (v.lacks_permit) AS n_without_permit,
    count(*) FILTER (
        v.is_invalid <> f.is_invalid OR v.is_suspect <> f.is_suspect OR v.lacks_permit <> f.lacks_permit
    ) AS n_changed
FROM (SELECT DISTINCT contract_version FROM contract_types) AS versions
LEFT JOIN verdicts AS v USING (contract_version)
LEFT JOIN (SELECT * FROM verdicts WHERE contract_version = 1) AS f ON f.id = v.id
GROUP BY versions.contract_version
