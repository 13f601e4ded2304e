WITH cur AS ({{current}}),
n AS (SELECT id, trim(regexp_replace(regexp_replace(lower(display_name), '[^a-z0-9\s]', ' ', 'g'), '\s+', ' ', 'g')) AS norm_title
      FROM cur WHERE display_name IS NOT NULL),
t AS (SELECT id, norm_title,
             list_filter(string_split(norm_title, ' '), lambda w: length(w) >= 2 AND NOT list_contains({{stop_words}}, w)) AS toks
      FROM n)
SELECT id, norm_title,
  list_concat(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1]),
              list_transform(range(1, len(toks) - 1), lambda i: toks[i] || ' ' || toks[i + 1] || ' ' || toks[i + 2])) AS phrases
FROM t
