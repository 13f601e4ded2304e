-- Every past highlight against each other work landed in its group.
WITH cur AS ({{current}}),
picks AS (SELECT * FROM {{highlights_backfill}} WHERE fwci > 0),
landed AS (SELECT DISTINCT execution_date, domain_id, domain_name, openalex_url AS id FROM {{landed_flat}})
SELECT p.execution_date, p.domain_id, p.domain_name, p.openalex_url AS id, own.cited_by_count,
       count(c.id)::BIGINT AS peers, avg((c.cited_by_count < own.cited_by_count)::INT) AS better_than
FROM picks p LEFT JOIN cur own ON own.id = p.openalex_url
LEFT JOIN landed l ON l.execution_date = p.execution_date AND l.domain_id IS NOT DISTINCT FROM p.domain_id
  AND l.domain_name IS NOT DISTINCT FROM p.domain_name AND l.id <> p.openalex_url
LEFT JOIN cur c ON c.id = l.id
GROUP BY ALL
