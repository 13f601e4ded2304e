WITH t AS ({{top_referenced_ids}}), d AS ({{work_details_bulk}})
SELECT DATE '{{ds}}' AS execution_date, d.*, t.ref_cnt_in_source
FROM t JOIN d ON d.id = t.id
QUALIFY row_number() OVER (ORDER BY t.rank) <= 3
