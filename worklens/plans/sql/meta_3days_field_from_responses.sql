WITH p AS ({{parse_facet_responses}}), lk AS ({{field_lookup}})
SELECT p.run_date AS execution_date,
  CAST(regexp_extract(p.filter, '^from_publication_date:(\d{4}-\d{2}-\d{2}),to_publication_date:(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS start_date,
  CAST(regexp_extract(p.filter, '^from_publication_date:(\d{4}-\d{2}-\d{2}),to_publication_date:(\d{4}-\d{2}-\d{2})$', 2) AS DATE) AS end_date,
  lk.domain, translate(p.key_display_name, ' -', '__') AS field, p.count::BIGINT AS count
FROM p LEFT JOIN lk ON lk.field = p.key_display_name
WHERE p.group_by = 'primary_topic.field.id' AND p.count IS NOT NULL
  AND regexp_matches(p.filter, '^from_publication_date:\d{4}-\d{2}-\d{2},to_publication_date:\d{4}-\d{2}-\d{2}$')
