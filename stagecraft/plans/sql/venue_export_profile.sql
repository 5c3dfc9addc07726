-- Longest value per column of both flattened venue outputs, with each table's row count.
WITH v AS (
    SELECT CAST(id AS VARCHAR) AS venue_id, name AS venue_name, shortDescription AS summary,
           En_Estado AS state, geoEstado AS geo_state, endereco AS address,
           CASE WHEN terms.mus_area IS NOT NULL THEN coalesce(array_to_string(terms.mus_area, ', '), '') END AS areas,
           location.latitude AS latitude, location.longitude AS longitude,
           terms.mus_area[1] AS area_1, terms.mus_area[2] AS area_2, terms.mus_area[3] AS area_3
    FROM venue_docs_raw
), e AS (
    SELECT CAST(occurrences[1].space.id AS VARCHAR) AS venue_id,
           occurrences[1].rule.startsOn AS starts_on,
           CASE WHEN occurrences IS NOT NULL THEN coalesce(array_to_string(list_transform(occurrences, lambda o: o.rule.description), ', '), '') END AS schedule,
           shortDescription AS summary, occurrences[1].space.En_Estado AS state,
           owner.name AS owner_name
    FROM venue_events_raw
), vl AS (UNPIVOT (SELECT * FROM v) ON COLUMNS(*) INTO NAME column_name VALUE val)
SELECT 'venues' AS table_name, c.column_name, CAST(max(length(vl.val)) AS INTEGER) AS max_length,
       CAST((SELECT count(*) FROM v) AS BIGINT) AS row_count
FROM (SELECT unnest(['venue_id','venue_name','summary','state','geo_state','address','areas',
                     'latitude','longitude','area_1','area_2','area_3']) AS column_name) c
LEFT JOIN vl ON vl.column_name = c.column_name
GROUP BY c.column_name
UNION ALL
SELECT 'venue_events', c.column_name, CAST(max(length(el.val)) AS INTEGER),
       CAST((SELECT count(*) FROM e) AS BIGINT)
FROM (SELECT unnest(['venue_id','starts_on','schedule','summary','state','owner_name']) AS column_name) c
LEFT JOIN (UNPIVOT (SELECT * FROM e) ON COLUMNS(*) INTO NAME column_name VALUE val) el
       ON el.column_name = c.column_name
GROUP BY c.column_name
