WITH corpus AS ({{corpus_as_of}}),
k AS (SELECT translate(type, ' -', '__') AS t FROM corpus)
SELECT DATE '{{ds}}' AS execution_date,
  count(*) FILTER (WHERE t = 'article')::BIGINT AS article,
  count(*) FILTER (WHERE t = 'book_chapter')::BIGINT AS book_chapter,
  count(*) FILTER (WHERE t = 'dataset')::BIGINT AS dataset,
  count(*) FILTER (WHERE t = 'preprint')::BIGINT AS preprint,
  count(*) FILTER (WHERE t = 'dissertation')::BIGINT AS dissertation,
  count(*) FILTER (WHERE t = 'book')::BIGINT AS book,
  count(*) FILTER (WHERE t = 'review')::BIGINT AS review,
  count(*) FILTER (WHERE t = 'paratext')::BIGINT AS paratext,
  count(*) FILTER (WHERE t = 'other')::BIGINT AS other,
  count(*) FILTER (WHERE t = 'libguides')::BIGINT AS libguides,
  count(*) FILTER (WHERE t = 'letter')::BIGINT AS letter,
  count(*) FILTER (WHERE t = 'reference_entry')::BIGINT AS reference_entry,
  count(*) FILTER (WHERE t = 'report')::BIGINT AS report,
  count(*) FILTER (WHERE t = 'peer_review')::BIGINT AS peer_review,
  count(*) FILTER (WHERE t = 'editorial')::BIGINT AS editorial,
  count(*) FILTER (WHERE t = 'erratum')::BIGINT AS erratum,
  count(*) FILTER (WHERE t = 'standard')::BIGINT AS standard,
  count(*) FILTER (WHERE t = 'grant')::BIGINT AS grant,
  count(*) FILTER (WHERE t = 'supplementary_materials')::BIGINT AS supplementary_materials,
  count(*) FILTER (WHERE t = 'retraction')::BIGINT AS retraction,
  count(*) FILTER (WHERE t = 'book_section')::BIGINT AS book_section,
  count(*) FILTER (WHERE t = 'database')::BIGINT AS database,
  count(*) FILTER (WHERE t = 'software')::BIGINT AS software,
  count(*) FILTER (WHERE t = 'report_component')::BIGINT AS report_component
FROM k
