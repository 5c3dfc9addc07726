-- Every path of the museum and event documents, with its JSON types, values and nulls.
WITH RECURSIVE nodes AS (
    SELECT 'venues' AS source, '' AS path, to_json(d) AS v FROM venue_docs_raw d
    UNION ALL SELECT 'events', '', to_json(e) FROM venue_events_raw e
    UNION ALL
    SELECT source, path || CASE WHEN json_type(v) = 'ARRAY' THEN '[]' WHEN path = '' THEN key ELSE '.' || key END,
           CASE WHEN json_type(v) = 'ARRAY' THEN v -> CAST(n AS INT) ELSE v -> ('$."' || key || '"') END
    FROM (SELECT source, path, v,
                 unnest(CASE json_type(v) WHEN 'OBJECT' THEN json_keys(v)
                        WHEN 'ARRAY' THEN CAST(range(CAST(json_array_length(v) AS BIGINT)) AS VARCHAR[]) ELSE [] END) AS key,
                 TRY_CAST(key AS BIGINT) AS n FROM nodes)
), typed AS (
    SELECT source, path, CASE WHEN json_type(v) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(v))
                              WHEN json_type(v) = 'VARCHAR' THEN 'string' ELSE 'number' END AS type
    FROM nodes WHERE path <> ''
)
SELECT source, path, string_agg(DISTINCT type, ', ' ORDER BY type) AS json_types, count(*) AS value_count,
       count(*) FILTER (type = 'null') AS null_count
FROM typed GROUP BY source, path
