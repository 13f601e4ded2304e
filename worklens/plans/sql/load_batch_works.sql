WITH o AS ({{run_objects}})
SELECT DATE '{{ds}}' AS run_date, id, display_name, doi, publication_date, fwci, referenced_works,
  regexp_extract(primary_topic.domain.id, '[^/]*$', 0) AS domain_id,
  primary_topic.domain.display_name AS domain_name, primary_topic.field.display_name AS field_name,
  primary_topic.subfield.display_name AS subfield_name
FROM o
