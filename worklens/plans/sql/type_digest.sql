WITH m AS (SELECT * FROM ({{type_mart}}) ORDER BY execution_date DESC LIMIT 1),
u AS (
  SELECT execution_date, 'article' AS type, article AS count FROM m UNION ALL
  SELECT execution_date, 'book_chapter', book_chapter FROM m UNION ALL
  SELECT execution_date, 'dataset', dataset FROM m UNION ALL
  SELECT execution_date, 'preprint', preprint FROM m UNION ALL
  SELECT execution_date, 'dissertation', dissertation FROM m UNION ALL
  SELECT execution_date, 'book', book FROM m UNION ALL
  SELECT execution_date, 'review', review FROM m UNION ALL
  SELECT execution_date, 'paratext', paratext FROM m UNION ALL
  SELECT execution_date, 'others', others FROM m),
p AS (SELECT *, CASE WHEN sum(count) OVER () <> 0
                     THEN count * 100.0::DOUBLE / (sum(count) OVER ())::DOUBLE END AS percent FROM u)
SELECT execution_date AS latest_date, type, count::BIGINT AS count, format('{:,}', count) AS count_text,
       percent, CASE WHEN percent IS NOT NULL THEN printf('%.1f', percent) END AS percent_text
FROM p
