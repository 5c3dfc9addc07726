-- Areas rendered as bracketed text, stripped of brackets and split on commas.
WITH t AS (
    SELECT id,
           CASE WHEN terms.mus_area IS NOT NULL THEN
               replace(replace('[' || array_to_string(list_transform(terms.mus_area, lambda x: coalesce(x, 'null')), ', ') || ']', '[', ''), ']', '')
           END AS areas_text
    FROM venue_docs_raw
)
SELECT id AS venue_id, areas_text,
       string_split(areas_text, ',')[1] AS area_1,
       string_split(areas_text, ',')[2] AS area_2,
       string_split(areas_text, ',')[3] AS area_3
FROM t
