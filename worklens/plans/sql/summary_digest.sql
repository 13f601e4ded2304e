WITH m AS ({{summary_mart}})
SELECT execution_date AS latest_date, total, total_diff, top_field_domain, top_field, top_field_count,
       format('{:,}', total) AS total_text
FROM m ORDER BY execution_date DESC LIMIT 1
