WITH m AS (SELECT * FROM ({{summary_mart}}) ORDER BY execution_date DESC LIMIT 1),
u AS (
  SELECT execution_date, 'physical_sciences' AS domain, physical_sciences AS count FROM m UNION ALL
  SELECT execution_date, 'life_sciences', life_sciences FROM m UNION ALL
  SELECT execution_date, 'health_sciences', health_sciences FROM m UNION ALL
  SELECT execution_date, 'social_sciences', social_sciences FROM m UNION ALL
  SELECT execution_date, 'unknown', unknown FROM m)
SELECT execution_date AS latest_date, domain, count::BIGINT AS count, format('{:,}', count) AS count_text FROM u
