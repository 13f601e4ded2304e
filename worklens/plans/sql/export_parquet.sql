SELECT id, make_timestamp(epoch_us(updated_date)) AS updated_date, publication_date FROM ({{current}})
