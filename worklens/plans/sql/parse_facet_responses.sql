WITH kept AS (
  SELECT * FROM facet_responses WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY run_date, group_by, filter ORDER BY fetched_at DESC, request_id DESC) = 1),
b AS (SELECT run_date, group_by, filter,
             from_json(body, '{"meta":{"count":"BIGINT"},"group_by":[{"key":"VARCHAR","key_display_name":"VARCHAR","count":"BIGINT"}]}') AS j
      FROM kept)
SELECT run_date, group_by, filter, j.meta.count AS total, g.key AS key, g.key_display_name AS key_display_name,
       g.count AS count
FROM b LEFT JOIN LATERAL (SELECT unnest(j.group_by) AS g) u ON true
