WITH cur AS ({{current}})
SELECT id, display_name AS title, doi, publication_date, type, open_access.is_oa AS is_oa,
  primary_topic.domain.display_name AS domain, primary_topic.field.display_name AS field,
  primary_topic.subfield.display_name AS subfield,
  coalesce(list_sum(list_transform(list_filter(counts_by_year, lambda x: x.year IS NOT NULL),
                                   lambda x: coalesce(x.cited_by_count, 0))), 0)::BIGINT AS citations_past_decade,
  coalesce(array_to_string(list_filter(list_transform(keywords, lambda k: k.display_name),
                                       lambda n: n IS NOT NULL AND n <> ''), ', '), '') AS keywords,
  fwci
FROM cur
