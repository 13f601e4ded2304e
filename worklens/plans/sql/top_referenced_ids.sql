WITH o AS ({{run_objects}}),
r AS (SELECT unnest(referenced_works) AS id FROM o),
c AS (SELECT id, count(*)::BIGINT AS n FROM r WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT row_number() OVER (ORDER BY n DESC, id ASC) AS rank, id, n FROM c QUALIFY rank <= 10)
SELECT CAST(rank AS INTEGER) AS rank, id, n AS ref_cnt_in_source, id IN (SELECT id FROM works) AS resolves FROM t
