WITH cur AS ({{current}})
SELECT id AS openalex_url,
  CASE WHEN length(display_name) < 50 THEN display_name ELSE substr(display_name, 1, 50) || '...' END AS title,
  authorships[1].author.display_name AS first_author, publication_date, cited_by_count, type,
  primary_topic.domain.display_name AS domain, primary_topic.subfield.display_name AS subfield
FROM cur
