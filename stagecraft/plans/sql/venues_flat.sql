-- Twelve text columns per museum document; area labels kept whole.
SELECT CAST(id AS VARCHAR) AS venue_id, name AS venue_name, shortDescription AS summary,
       En_Estado AS state, geoEstado AS geo_state, endereco AS address,
       CASE WHEN terms.mus_area IS NOT NULL THEN coalesce(array_to_string(terms.mus_area, ', '), '') END AS areas,
       location.latitude AS latitude, location.longitude AS longitude,
       terms.mus_area[1] AS area_1, terms.mus_area[2] AS area_2, terms.mus_area[3] AS area_3
FROM venue_docs_raw
