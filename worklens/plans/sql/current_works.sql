SELECT id, doi, display_name, publication_date, type, language, fwci, cited_by_count, created_date,
       make_timestamp(epoch_us(updated_date)) AS updated_date
FROM ({{current}})
