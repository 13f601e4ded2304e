WITH s AS ({{field_snapshot}})
SELECT execution_date, domain, field, count,
       count / sum(count) OVER (PARTITION BY domain) AS share
FROM s
