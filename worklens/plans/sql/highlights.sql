WITH f AS ({{recent_works_flat}})
SELECT execution_date, openalex_url, doi, title, publication_date, fwci, domain_id, domain_name, work_id
FROM f
QUALIFY row_number() OVER (PARTITION BY domain_id, domain_name
                           ORDER BY fwci DESC NULLS LAST, publication_date ASC NULLS LAST, work_id ASC) = 1
