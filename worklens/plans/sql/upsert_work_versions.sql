SELECT id, make_timestamp(epoch_us(updated_date)) AS updated_date, fwci, cited_by_count, display_name FROM works
WHERE epoch_us(updated_date) <= {{cutoff_us}}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1
