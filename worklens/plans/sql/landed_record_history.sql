-- Dated versions of every landed work over all runs.
WITH lf AS ({{live_files}}),
c AS (SELECT CAST(regexp_extract(path, 'work_(\d{4}-\d{2}-\d{2})_', 1) AS DATE) AS run, modified_at, path,
             from_json(CASE WHEN reason IS NULL THEN content END, '["JSON"]') AS ws
      FROM lf WHERE reason IS NULL),
o AS (SELECT run, modified_at, path, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos FROM c),
r AS (SELECT w->>'id' AS id, run, w->>'display_name' AS title, w->>'doi' AS doi,
             TRY_CAST(w->>'fwci' AS DOUBLE) AS fwci, w->'primary_topic'->'domain'->>'display_name' AS domain_name,
             coalesce(json_array_length(w->'referenced_works'), 0)::BIGINT AS reference_count
      FROM o WHERE json_type(w) = 'OBJECT' AND json_type(w->'id') = 'VARCHAR'
      QUALIFY row_number() OVER (PARTITION BY w->>'id', run ORDER BY modified_at DESC, path DESC, pos DESC) = 1),
s AS (SELECT *, {'t': title, 'd': doi, 'f': fwci, 'n': domain_name, 'r': reference_count} AS rec FROM r),
v AS (SELECT *, CASE WHEN lag(run) OVER (PARTITION BY id ORDER BY run) IS NULL
                       OR rec IS DISTINCT FROM lag(rec) OVER (PARTITION BY id ORDER BY run) THEN 1 ELSE 0 END AS begins
      FROM s),
n AS (SELECT *, (sum(begins) OVER (PARTITION BY id ORDER BY run))::INTEGER AS version FROM v)
SELECT id, version, min(run) AS first_run, max(run) AS last_run, any_value(title) AS title, any_value(doi) AS doi,
       any_value(fwci) AS fwci, any_value(domain_name) AS domain_name, any_value(reference_count) AS reference_count
FROM n GROUP BY id, version
