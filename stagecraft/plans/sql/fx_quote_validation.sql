-- Per raw FX column: rows, values missing (NULL or blank) and present-but-unparseable values.
WITH flags AS (
    SELECT regexp_replace(coalesce(cotacaoCompra, ''), '^\s+|\s+$', '', 'g') = '' AS m1,
           CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END IS NULL AS p1,
           regexp_replace(coalesce(cotacaoVenda, ''), '^\s+|\s+$', '', 'g') = '' AS m2,
           CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END IS NULL AS p2,
           regexp_replace(coalesce(dataHoraCotacao, ''), '^\s+|\s+$', '', 'g') = '' AS m3,
           CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END IS NULL AS p3
    FROM fx_quotes_raw
)
SELECT 'cotacaoCompra' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE m1) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT m1 AND p1) AS BIGINT) AS invalid FROM flags
UNION ALL
SELECT 'cotacaoVenda', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE m2) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT m2 AND p2) AS BIGINT) FROM flags
UNION ALL
SELECT 'dataHoraCotacao', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE m3) AS BIGINT),
       CAST(count(*) FILTER (WHERE NOT m3 AND p3) AS BIGINT) FROM flags
