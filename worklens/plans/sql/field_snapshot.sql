WITH corpus AS ({{corpus_as_of}}), lk AS ({{field_lookup}}),
g AS (SELECT translate(primary_topic.field.display_name, ' -', '__') AS field, count(*)::BIGINT AS cnt,
             min(primary_topic.field.display_name) AS raw
      FROM corpus WHERE primary_topic.field.display_name IS NOT NULL GROUP BY 1)
SELECT DATE '{{ds}}' AS execution_date, lk.domain, g.field, g.cnt AS count
FROM g LEFT JOIN lk ON lk.field = g.raw
