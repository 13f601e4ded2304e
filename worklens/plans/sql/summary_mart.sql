-- Summary table for every run date {{date_from}}..{{date_to}}, by brute force.
WITH hist AS ({{corpus_history}}), lk AS ({{field_lookup}}),
dates AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '{{date_from}}', DATE '{{date_to}}', INTERVAL 1 DAY) t(d)),
vis AS (
  SELECT dates.ds, w.id, w.created_date, w.publication_date, w.primary_topic
  FROM dates JOIN works w
    ON epoch_us(w.updated_date) < (date_diff('day', DATE '1970-01-01', dates.ds) + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY dates.ds, w.id ORDER BY w.updated_date DESC) = 1),
rf AS (SELECT ds, translate(primary_topic.field.display_name, ' -', '__') AS field, count(*)::BIGINT AS cnt,
              min(primary_topic.field.display_name) AS raw
       FROM vis WHERE created_date <= ds AND primary_topic.field.display_name IS NOT NULL
         AND publication_date BETWEEN ds - 3 AND ds GROUP BY 1, 2),
top AS (SELECT rf.ds, lk.domain, rf.field, rf.cnt FROM rf LEFT JOIN lk ON lk.field = rf.raw
        QUALIFY row_number() OVER (PARTITION BY rf.ds ORDER BY rf.cnt DESC, rf.field) = 1)
SELECT h.execution_date, h.total,
  coalesce(h.total - lag(h.total) OVER (ORDER BY h.execution_date), 0)::BIGINT AS total_diff,
  h.physical_sciences, h.life_sciences, h.health_sciences, h.social_sciences, h.unknown,
  top.domain AS top_field_domain, top.field AS top_field, top.cnt AS top_field_count
FROM hist h LEFT JOIN top ON top.ds = h.execution_date
