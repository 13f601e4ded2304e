-- Type table for every run date {{date_from}}..{{date_to}}, by brute force.
WITH dates AS (SELECT CAST(d AS DATE) AS ds FROM generate_series(DATE '{{date_from}}', DATE '{{date_to}}', INTERVAL 1 DAY) t(d)),
vis AS (
  SELECT dates.ds, w.id, w.created_date, w.type
  FROM dates JOIN works w
    ON epoch_us(w.updated_date) < (date_diff('day', DATE '1970-01-01', dates.ds) + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY dates.ds, w.id ORDER BY w.updated_date DESC) = 1),
k AS (SELECT ds, translate(type, ' -', '__') AS t FROM vis WHERE created_date <= ds)
SELECT dates.ds AS execution_date,
  count(k.ds) FILTER (WHERE t = 'article')::BIGINT AS article,
  count(k.ds) FILTER (WHERE t = 'book_chapter')::BIGINT AS book_chapter,
  count(k.ds) FILTER (WHERE t = 'dataset')::BIGINT AS dataset,
  count(k.ds) FILTER (WHERE t = 'preprint')::BIGINT AS preprint,
  count(k.ds) FILTER (WHERE t = 'dissertation')::BIGINT AS dissertation,
  count(k.ds) FILTER (WHERE t = 'book')::BIGINT AS book,
  count(k.ds) FILTER (WHERE t = 'review')::BIGINT AS review,
  count(k.ds) FILTER (WHERE t = 'paratext')::BIGINT AS paratext,
  count(k.ds) FILTER (WHERE t = 'other' OR t = 'libguides' OR t = 'letter' OR t = 'reference_entry' OR t = 'report' OR t = 'peer_review' OR t = 'editorial' OR t = 'erratum' OR t = 'standard' OR t = 'grant' OR t = 'supplementary_materials' OR t = 'retraction' OR t = 'book_section' OR t = 'database' OR t = 'software' OR t = 'report_component')::BIGINT AS others
FROM dates LEFT JOIN k ON k.ds = dates.ds GROUP BY dates.ds
