-- Per publication day: bad live files, works in readable ones, and corpus works that these lack
-- on days with a bad file or none.
WITH days AS (SELECT CAST(d AS DATE) AS p FROM generate_series(DATE '{{ds}}' - 6, DATE '{{ds}}', INTERVAL 1 DAY) t(d)),
f AS (SELECT CAST(regexp_extract(path, 'work_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_[^/]*\.json$', 2) AS DATE) AS p, reason, content
      FROM ({{live_files}}) WHERE run_folder = DATE '{{ds}}'),
held AS (SELECT DISTINCT p, w.id FROM (
  SELECT p, unnest(from_json(CASE WHEN reason IS NULL THEN content END, '[{"id":"VARCHAR"}]')) AS w FROM f)
  WHERE w.id IS NOT NULL),
state AS (
  SELECT p, (SELECT count(*) FROM f WHERE f.p = days.p) AS files,
         (SELECT count(*) FROM f WHERE f.p = days.p AND reason IS NOT NULL) AS bad,
         (SELECT count(*) FROM held WHERE held.p = days.p) AS kept FROM days),
lacking AS (SELECT e.publication_date AS p, count(*) AS n FROM ({{extract_recent_works}}) e
  WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.p = e.publication_date AND held.id = e.id) GROUP BY 1)
SELECT DATE '{{ds}}' AS run_date, state.p AS publication_date, bad::BIGINT AS bad_files, kept::BIGINT AS works_kept,
       CASE WHEN files = 0 OR bad > 0 THEN coalesce(n, 0) ELSE 0 END::BIGINT AS works_added
FROM state LEFT JOIN lacking ON lacking.p = state.p
