-- Work objects of the readable live files of run {{ds}} (repeats kept).
SELECT w.* FROM (
  SELECT unnest(from_json(CASE WHEN reason IS NULL THEN content END, '[{"id":"VARCHAR","display_name":"VARCHAR","doi":"VARCHAR","publication_date":"DATE","primary_topic":{"id":"VARCHAR","display_name":"VARCHAR","subfield":{"id":"VARCHAR","display_name":"VARCHAR"},"field":{"id":"VARCHAR","display_name":"VARCHAR"},"domain":{"id":"VARCHAR","display_name":"VARCHAR"}},"referenced_works":["VARCHAR"],"fwci":"DOUBLE"}]')) AS w
  FROM ({{live_files}}) lf
  WHERE run_folder = DATE '{{ds}}' AND reason IS NULL
)
