-- Field counts of every run date {{date_from}}..{{date_to}} with their change, by brute force.
WITH lk AS ({{field_lookup}}),
dates AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '{{date_from}}', DATE '{{date_to}}', INTERVAL 1 DAY) t(d)),
vis AS (
  SELECT dates.ds, w.id, w.created_date, w.primary_topic
  FROM dates JOIN works w
    ON epoch_us(w.updated_date) < (date_diff('day', DATE '1970-01-01', dates.ds) + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY dates.ds, w.id ORDER BY w.updated_date DESC) = 1),
g AS (SELECT ds, translate(primary_topic.field.display_name, ' -', '__') AS field, count(*)::BIGINT AS cnt,
             min(primary_topic.field.display_name) AS raw
      FROM vis WHERE created_date <= ds AND primary_topic.field.display_name IS NOT NULL GROUP BY 1, 2),
r AS (SELECT g.ds, lk.domain, g.field, g.cnt FROM g LEFT JOIN lk ON lk.field = g.raw),
s AS (SELECT dates.ds, f.domain, f.field FROM (SELECT domain, field, min(ds) AS first FROM r GROUP BY 1, 2) f
      JOIN dates ON dates.ds >= f.first),
c AS (SELECT s.ds, s.domain, s.field, coalesce(r.cnt, 0) AS cnt
      FROM s LEFT JOIN r ON r.field = s.field AND r.ds = s.ds)
SELECT ds AS execution_date, domain, field, cnt::BIGINT AS count,
       (cnt - coalesce(lag(cnt) OVER (PARTITION BY field ORDER BY ds),
                       CASE WHEN ds = DATE '{{date_from}}' THEN cnt ELSE 0 END))::BIGINT AS change
FROM c
