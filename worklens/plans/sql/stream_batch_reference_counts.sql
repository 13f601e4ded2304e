WITH lf AS ({{live_files}}),
o AS (SELECT run_folder, unnest(from_json(CASE WHEN reason IS NULL THEN content END, '[{"referenced_works":["VARCHAR"]}]')) AS w
      FROM lf WHERE reason IS NULL),
r AS (SELECT run_folder, unnest(w.referenced_works) AS cited_id FROM o)
SELECT run_folder AS run_date, cited_id, count(*)::BIGINT AS refs FROM r WHERE cited_id IS NOT NULL GROUP BY 1, 2
