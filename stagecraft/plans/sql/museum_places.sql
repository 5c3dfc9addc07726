-- Museums once each, with coordinates as numbers; a decimal comma counts as a point.
WITH docs AS (
    SELECT DISTINCT id, name, En_Estado,
           replace(regexp_replace(location.latitude, '^\s+|\s+$', '', 'g'), ',', '.') AS lat,
           replace(regexp_replace(location.longitude, '^\s+|\s+$', '', 'g'), ',', '.') AS lon
    FROM venue_docs_raw
), numbers AS (
    SELECT id, name, En_Estado,
           CASE WHEN regexp_full_match(lat, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lat AS DECIMAL(38,20)) END AS lat,
           CASE WHEN regexp_full_match(lon, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(lon AS DECIMAL(38,20)) END AS lon
    FROM docs
)
SELECT id AS venue_id, name AS venue_name, En_Estado AS state,
       CASE WHEN abs(lat) <= 90 THEN CAST(lat AS DECIMAL(9,6)) END AS latitude,
       CASE WHEN abs(lon) <= 180 THEN CAST(lon AS DECIMAL(9,6)) END AS longitude
FROM numbers
