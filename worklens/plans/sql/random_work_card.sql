WITH c AS ({{work_cards}})
SELECT * FROM c ORDER BY md5('{{seed}}' || ':' || openalex_url) LIMIT 1
