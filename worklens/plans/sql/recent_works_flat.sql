WITH o AS ({{run_objects}})
SELECT DATE '{{ds}}' AS execution_date, regexp_extract(id, '[^/]*$', 0) AS work_id, id AS openalex_url, doi,
  display_name AS title, publication_date, fwci,
  CASE WHEN primary_topic IS NULL THEN 'None' ELSE regexp_extract(primary_topic.domain.id, '[^/]*$', 0) END AS domain_id,
  CASE WHEN primary_topic IS NULL THEN '' ELSE primary_topic.domain.display_name END AS domain_name,
  CAST(len(referenced_works) AS INTEGER) AS n_refs
FROM o
