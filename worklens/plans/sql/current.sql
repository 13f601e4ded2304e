-- Current works: the newest version of every id.
SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1
