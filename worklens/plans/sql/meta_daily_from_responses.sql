WITH p AS ({{parse_facet_responses}})
SELECT run_date AS execution_date,
  CAST(regexp_extract(filter, '^publication_date:(\d{4}-\d{2}-\d{2})$', 1) AS DATE) AS publication_date,
  max(total)::BIGINT AS total,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Physical_Sciences'), 0)::BIGINT AS physical_sciences,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Life_Sciences'), 0)::BIGINT AS life_sciences,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Health_Sciences'), 0)::BIGINT AS health_sciences,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Social_Sciences'), 0)::BIGINT AS social_sciences,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'unknown'), 0)::BIGINT AS unknown
FROM p WHERE group_by = 'primary_topic.domain.id:include_unknown'
  AND regexp_matches(filter, '^publication_date:\d{4}-\d{2}-\d{2}$')
GROUP BY 1, 2
