WITH cur AS ({{current}}),
wf AS (SELECT primary_topic.field.display_name AS field, count(*)::BIGINT AS n_works FROM cur
       WHERE primary_topic.field.display_name IS NOT NULL GROUP BY 1),
ln AS (SELECT field, count(DISTINCT domain)::BIGINT AS n_domains FROM field_domains
       WHERE field IS NOT NULL GROUP BY 1)
SELECT wf.field, 'missing' AS issue, wf.n_works, 0::BIGINT AS n_domains FROM wf
  WHERE wf.field NOT IN (SELECT field FROM ln)
UNION ALL
SELECT ln.field, 'ambiguous', coalesce(wf.n_works, 0)::BIGINT, ln.n_domains FROM ln LEFT JOIN wf ON wf.field = ln.field
  WHERE ln.n_domains > 1
UNION ALL
SELECT ln.field, 'unused', 0::BIGINT, ln.n_domains FROM ln WHERE ln.field NOT IN (SELECT field FROM wf)
