-- The bot's recommendation answer over a stored feed table registered as ``feed``.
WITH l AS (SELECT max(execution_date) AS d FROM feed)
SELECT f.execution_date - 6 AS period_start, f.execution_date AS period_end, f.type AS section,
  CAST(row_number() OVER (PARTITION BY f.type ORDER BY f.title ASC NULLS LAST, f.url ASC NULLS LAST) AS INTEGER) AS position,
  f.keyword, f.title, f.url,
  CASE WHEN f.url IS NOT NULL AND f.title IS NOT NULL THEN '<' || f.url || '|' || f.title || '>'
       ELSE coalesce(f.title, f.url) END AS link
FROM feed f JOIN l ON f.execution_date = l.d
