-- Resolved field lookup: the last stored row of every non-null field wins.
SELECT field, arg_max(domain, rn) AS domain
FROM (SELECT field, domain, row_number() OVER () AS rn FROM field_domains)
WHERE field IS NOT NULL GROUP BY field
