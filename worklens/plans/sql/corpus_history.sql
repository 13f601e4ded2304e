-- The corpus snapshot of every run date {{date_from}}..{{date_to}}, by brute force.
WITH dates AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '{{date_from}}', DATE '{{date_to}}', INTERVAL 1 DAY) t(d)),
vis AS (
  SELECT dates.ds, w.id, w.created_date, w.primary_topic, w.open_access
  FROM dates JOIN works w
    ON epoch_us(w.updated_date) < (date_diff('day', DATE '1970-01-01', dates.ds) + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY dates.ds, w.id ORDER BY w.updated_date DESC) = 1),
k AS (SELECT ds, translate(primary_topic.domain.display_name, ' -', '__') AS d, open_access.is_oa AS oa
      FROM vis WHERE created_date <= ds)
SELECT dates.ds AS execution_date, count(k.ds)::BIGINT AS total,
  count(k.ds) FILTER (WHERE d = 'Physical_Sciences')::BIGINT AS physical_sciences,
  count(k.ds) FILTER (WHERE d = 'Life_Sciences')::BIGINT AS life_sciences,
  count(k.ds) FILTER (WHERE d = 'Health_Sciences')::BIGINT AS health_sciences,
  count(k.ds) FILTER (WHERE d = 'Social_Sciences')::BIGINT AS social_sciences,
  count(k.ds) FILTER (WHERE k.ds IS NOT NULL AND d IS NULL)::BIGINT AS unknown,
  count(k.ds) FILTER (WHERE oa)::BIGINT AS oa_true
FROM dates LEFT JOIN k ON k.ds = dates.ds GROUP BY dates.ds
