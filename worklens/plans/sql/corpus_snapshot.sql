WITH corpus AS ({{corpus_as_of}}),
k AS (SELECT translate(primary_topic.domain.display_name, ' -', '__') AS d, open_access.is_oa AS oa FROM corpus)
SELECT DATE '{{ds}}' AS execution_date, count(*)::BIGINT AS total,
  count(*) FILTER (WHERE d = 'Physical_Sciences')::BIGINT AS physical_sciences,
  count(*) FILTER (WHERE d = 'Life_Sciences')::BIGINT AS life_sciences,
  count(*) FILTER (WHERE d = 'Health_Sciences')::BIGINT AS health_sciences,
  count(*) FILTER (WHERE d = 'Social_Sciences')::BIGINT AS social_sciences,
  count(*) FILTER (WHERE d IS NULL)::BIGINT AS unknown,
  count(*) FILTER (WHERE oa)::BIGINT AS oa_true
FROM k
