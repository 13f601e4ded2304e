SELECT * FROM {{landed_flat}}
QUALIFY row_number() OVER (PARTITION BY execution_date, domain_id, domain_name
                           ORDER BY fwci DESC NULLS LAST, publication_date ASC NULLS LAST, work_id ASC) = 1
