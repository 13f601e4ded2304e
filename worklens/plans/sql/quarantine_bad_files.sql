WITH lf AS ({{live_files}})
SELECT path,
  CAST(regexp_extract(path, 'work_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_[^/]*\.json$', 1) AS DATE) AS run_date,
  CAST(regexp_extract(path, 'work_(\d{4}-\d{2}-\d{2})_(\d{4}-\d{2}-\d{2})_[^/]*\.json$', 2) AS DATE) AS publication_date,
  length, reason
FROM lf WHERE reason IS NOT NULL
