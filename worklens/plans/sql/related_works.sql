-- Pairs of works in each list, counted over all lists.
WITH cur AS ({{current}}),
lists AS (SELECT id AS citing, unnest(referenced_works) AS cited FROM cur),
held AS (SELECT DISTINCT citing, cited FROM lists WHERE cited IN (SELECT id FROM cur)),
pairs AS (
  SELECT a.cited AS id, b.cited AS related_id, count(*)::BIGINT AS cited_together
  FROM held a JOIN held b ON a.citing = b.citing AND a.cited <> b.cited
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY cited_together DESC, related_id)::INT AS rank FROM pairs)
SELECT r.id, r.rank, r.related_id, c.display_name AS title, r.cited_together
FROM ranked r JOIN cur c ON c.id = r.related_id WHERE r.rank <= 5
