WITH p AS ({{parse_facet_responses}}), lk AS ({{field_lookup}})
SELECT p.run_date AS execution_date, lk.domain, translate(p.key_display_name, ' -', '__') AS field,
       p.count::BIGINT AS count
FROM p LEFT JOIN lk ON lk.field = p.key_display_name
WHERE p.group_by = 'primary_topic.field.id' AND p.filter IS NULL AND p.count IS NOT NULL
