-- Newest version of every landing path, with its run folder date and readability.
SELECT *,
  CAST(NULLIF(regexp_extract(path, '/works/(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS run_folder,
  CASE WHEN length = 0 THEN 'empty'
       WHEN NOT coalesce(CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' END, false) THEN 'malformed' END AS reason
FROM batch_files
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) = 1
