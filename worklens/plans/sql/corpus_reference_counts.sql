WITH cur AS ({{current}}),
r AS (SELECT id AS citing, unnest(referenced_works) AS cited_id FROM cur)
SELECT cited_id, count(*)::BIGINT AS refs, count(DISTINCT citing)::BIGINT AS citing_works,
       cited_id IN (SELECT id FROM works) AS resolves
FROM r WHERE cited_id IS NOT NULL GROUP BY cited_id
