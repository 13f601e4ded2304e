WITH s AS (SELECT * FROM ({{click_rows}}) WHERE user_id IS NOT NULL AND answer IS NOT NULL)
SELECT coalesce(DATE '1970-01-01' + CAST(floor(TRY_CAST(action_ts AS DECIMAL(24, 6)) / 86400) AS INTEGER),
                DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER)) AS click_date,
       answer, count(*)::BIGINT AS selections, count(DISTINCT user_id)::BIGINT AS users
FROM s GROUP BY 1, 2
