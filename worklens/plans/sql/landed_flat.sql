-- Works of the readable live files of every run date, with their domain.
WITH lf AS ({{live_files}}),
o AS (SELECT run_folder, unnest(from_json(CASE WHEN reason IS NULL THEN content END, '[{"id":"VARCHAR","display_name":"VARCHAR","doi":"VARCHAR","publication_date":"DATE","primary_topic":{"id":"VARCHAR","display_name":"VARCHAR","subfield":{"id":"VARCHAR","display_name":"VARCHAR"},"field":{"id":"VARCHAR","display_name":"VARCHAR"},"domain":{"id":"VARCHAR","display_name":"VARCHAR"}},"referenced_works":["VARCHAR"],"fwci":"DOUBLE"}]')) AS w
      FROM lf WHERE reason IS NULL AND run_folder BETWEEN DATE '{{date_from}}' AND DATE '{{date_to}}'),
f AS (SELECT run_folder AS execution_date, w.id AS openalex_url, w.doi, w.display_name AS title, w.publication_date, w.fwci,
        CASE WHEN w.primary_topic IS NULL THEN 'None' ELSE regexp_extract(w.primary_topic.domain.id, '[^/]*$', 0) END AS domain_id,
        CASE WHEN w.primary_topic IS NULL THEN '' ELSE w.primary_topic.domain.display_name END AS domain_name,
        regexp_extract(w.id, '[^/]*$', 0) AS work_id
      FROM o)
SELECT * FROM f
