SELECT id, make_timestamp(epoch_us(updated_date)) AS updated_date, fwci, cited_by_count FROM ({{current}})
