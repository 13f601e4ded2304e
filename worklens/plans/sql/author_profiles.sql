-- Every author's works one by one, ranked by citations for the h-index.
WITH cur AS ({{current}}),
listed AS (SELECT unnest(authorships).author AS author, * FROM cur),
names AS (SELECT author.id AS author_id, max(author.display_name) AS name FROM listed GROUP BY ALL),
held AS (
  SELECT DISTINCT author.id AS author_id, id, cited_by_count AS cited, year(publication_date)::INT AS y,
         replace(replace(primary_topic.field.display_name, ' ', '_'), '-', '_') AS field
  FROM listed WHERE author.id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cited DESC, id) AS place FROM held),
fields AS (
  SELECT author_id, field FROM held WHERE field IS NOT NULL GROUP BY author_id, field
  QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, field) = 1)
SELECT author_id, any_value(name) AS name, count(*)::BIGINT AS works, sum(cited)::BIGINT AS citations,
       count(*) FILTER (cited >= place)::BIGINT AS h_index, min(y) AS first_year, max(y) AS last_year,
       any_value(f.field) AS main_field, any_value(id) FILTER (place = 1) AS top_work
FROM ranked JOIN names USING (author_id) LEFT JOIN fields f USING (author_id) GROUP BY author_id
