WITH p AS ({{parse_facet_responses}}),
m AS (SELECT run_date, max(total)::BIGINT AS total,
        coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Physical_Sciences'), 0)::BIGINT AS physical_sciences,
        coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Life_Sciences'), 0)::BIGINT AS life_sciences,
        coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Health_Sciences'), 0)::BIGINT AS health_sciences,
        coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'Social_Sciences'), 0)::BIGINT AS social_sciences,
        coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'unknown'), 0)::BIGINT AS unknown
      FROM p WHERE group_by = 'primary_topic.domain.id:include_unknown' AND filter IS NULL GROUP BY run_date),
oa AS (SELECT run_date, sum(count)::BIGINT AS oa_true FROM p
       WHERE group_by = 'is_oa:include_unknown' AND filter IS NULL AND key_display_name = 'true' GROUP BY run_date)
SELECT m.run_date AS execution_date, total, physical_sciences, life_sciences, health_sciences, social_sciences,
       unknown, oa.oa_true
FROM m LEFT JOIN oa ON oa.run_date = m.run_date
