WITH cur AS ({{current}}),
q AS (SELECT string_split(trim(regexp_replace(regexp_replace(lower('{{phrase}}'), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), ' ') AS words),
n AS (SELECT *, string_split(trim(regexp_replace(regexp_replace(lower(display_name), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')), ' ') AS tw
      FROM cur WHERE display_name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY fwci DESC NULLS LAST, id ASC) AS INTEGER) AS rank, id,
       display_name AS title, fwci, doi, publication_date
FROM n, q WHERE len(list_filter(q.words, lambda x: NOT list_contains(n.tw, x))) = 0
ORDER BY fwci DESC NULLS LAST, id ASC LIMIT 10
