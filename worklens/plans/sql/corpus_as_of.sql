-- Works as the corpus stood on {{ds}}: newest version updated on or before that day (UTC),
-- kept only if created by then.
SELECT * FROM (
  SELECT * FROM works
  WHERE epoch_us(updated_date) < (date_diff('day', DATE '1970-01-01', DATE '{{ds}}') + 1) * 86400000000
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1
) WHERE created_date <= DATE '{{ds}}'
