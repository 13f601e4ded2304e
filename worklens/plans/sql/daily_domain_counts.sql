WITH corpus AS ({{corpus_as_of}}),
days AS (SELECT CAST(d AS DATE) AS p FROM generate_series(DATE '{{ds}}' - 6, DATE '{{ds}}', INTERVAL 1 DAY) t(d)),
k AS (SELECT publication_date AS p, translate(primary_topic.domain.display_name, ' -', '__') AS d FROM corpus)
SELECT DATE '{{ds}}' AS execution_date, days.p AS publication_date, count(k.p)::BIGINT AS total,
  count(k.p) FILTER (WHERE k.d = 'Physical_Sciences')::BIGINT AS physical_sciences,
  count(k.p) FILTER (WHERE k.d = 'Life_Sciences')::BIGINT AS life_sciences,
  count(k.p) FILTER (WHERE k.d = 'Health_Sciences')::BIGINT AS health_sciences,
  count(k.p) FILTER (WHERE k.d = 'Social_Sciences')::BIGINT AS social_sciences,
  count(k.p) FILTER (WHERE k.d IS NULL)::BIGINT AS unknown
FROM days LEFT JOIN k ON k.p = days.p GROUP BY days.p
