WITH p AS ({{parse_facet_responses}})
SELECT run_date AS execution_date,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'article'), 0)::BIGINT AS article,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'book_chapter'), 0)::BIGINT AS book_chapter,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'dataset'), 0)::BIGINT AS dataset,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'preprint'), 0)::BIGINT AS preprint,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'dissertation'), 0)::BIGINT AS dissertation,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'book'), 0)::BIGINT AS book,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'review'), 0)::BIGINT AS review,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'paratext'), 0)::BIGINT AS paratext,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'other'), 0)::BIGINT AS other,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'libguides'), 0)::BIGINT AS libguides,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'letter'), 0)::BIGINT AS letter,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'reference_entry'), 0)::BIGINT AS reference_entry,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'report'), 0)::BIGINT AS report,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'peer_review'), 0)::BIGINT AS peer_review,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'editorial'), 0)::BIGINT AS editorial,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'erratum'), 0)::BIGINT AS erratum,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'standard'), 0)::BIGINT AS standard,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'grant'), 0)::BIGINT AS grant,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'supplementary_materials'), 0)::BIGINT AS supplementary_materials,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'retraction'), 0)::BIGINT AS retraction,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'book_section'), 0)::BIGINT AS book_section,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'database'), 0)::BIGINT AS database,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'software'), 0)::BIGINT AS software,
  coalesce(sum(count) FILTER (WHERE translate(key_display_name, ' -', '__') = 'report_component'), 0)::BIGINT AS report_component
FROM p WHERE group_by = 'type:include_unknown' AND filter IS NULL
GROUP BY run_date
