WITH lf AS ({{live_files}}),
o AS (SELECT run_folder, unnest(from_json(CASE WHEN reason IS NULL THEN content END, '[{"id":"VARCHAR","publication_date":"DATE"}]')) AS w
      FROM lf WHERE reason IS NULL),
f AS (SELECT w.id AS id, min({'r': run_folder, 'p': w.publication_date}) AS f FROM o WHERE w.id IS NOT NULL GROUP BY w.id)
SELECT f.r AS run_date, count(*)::BIGINT AS new_works,
       count(*) FILTER (WHERE date_diff('day', f.p, f.r) >= 1)::BIGINT AS late_works,
       CAST(max(date_diff('day', f.p, f.r)) AS INTEGER) AS max_lag_days
FROM f WHERE f.r > (SELECT min(run_folder) FROM o) GROUP BY f.r
