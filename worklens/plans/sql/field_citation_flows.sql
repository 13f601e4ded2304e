-- Every citation between two works that have a field, counted by their fields.
WITH cur AS ({{current}}),
f AS (SELECT id, replace(replace(primary_topic.field.display_name, ' ', '_'), '-', '_') AS field, referenced_works
      FROM cur WHERE primary_topic.field.display_name IS NOT NULL),
pairs AS (SELECT DISTINCT id, field, unnest(referenced_works) AS cited FROM f),
flows AS (SELECT p.field AS citing_field, c.field AS cited_field, count(*)::BIGINT AS citations
          FROM pairs p JOIN f c ON c.id = p.cited AND p.id <> p.cited GROUP BY ALL)
SELECT citing_field, cited_field, citations,
       citations / sum(citations) OVER (PARTITION BY citing_field) AS share,
       citations / sum(citations) OVER (PARTITION BY citing_field)
         / (sum(citations) OVER (PARTITION BY cited_field) / sum(citations) OVER ()) AS affinity
FROM flows
