WITH corpus AS ({{corpus_as_of}})
SELECT DATE '{{ds}}' AS run_date, id, display_name, doi, publication_date,
  CASE WHEN primary_topic IS NOT NULL THEN {'id': primary_topic.id, 'display_name': primary_topic.display_name,
       'subfield': primary_topic.subfield, 'field': primary_topic.field, 'domain': primary_topic.domain} END AS primary_topic,
  referenced_works, fwci
FROM corpus WHERE publication_date BETWEEN DATE '{{ds}}' - 6 AND DATE '{{ds}}'
