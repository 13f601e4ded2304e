WITH lf AS ({{live_files}}),
days AS (SELECT CAST(d AS DATE) AS p FROM generate_series(DATE '{{ds}}' - 6, DATE '{{ds}}', INTERVAL 1 DAY) t(d)),
f AS (SELECT CAST(regexp_extract(path, 'work_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_[^/]*\.json$', 2) AS DATE) AS p,
             reason, json_array_length(CASE WHEN reason IS NULL THEN content END) AS n
      FROM lf WHERE run_folder = DATE '{{ds}}'),
g AS (SELECT p, count(*)::BIGINT AS files, bool_or(reason = 'empty') AS any_empty,
             bool_or(reason = 'malformed') AS any_bad, sum(n) AS n FROM f GROUP BY p)
SELECT DATE '{{ds}}' AS run_date, days.p AS publication_date, coalesce(g.files, 0)::BIGINT AS files,
  CASE WHEN coalesce(g.files, 0) = 0 THEN 'missing' WHEN g.any_empty THEN 'empty'
       WHEN g.any_bad THEN 'malformed' ELSE 'ok' END AS status,
  coalesce(g.n, 0)::BIGINT AS n_works
FROM days LEFT JOIN g ON g.p = days.p
