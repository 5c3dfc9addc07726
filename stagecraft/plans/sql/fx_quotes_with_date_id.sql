-- Refined quotes with the id of the calendar day (2009-01-01 .. 2024-12-31) holding them.
WITH refined AS (
    SELECT CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS buy_rate,
           CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS sell_rate,
           CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END AS quoted_at
    FROM fx_quotes_raw
)
SELECT CAST(date_diff('day', DATE '2009-01-01', CAST(quoted_at AS DATE)) + 1 AS BIGINT) AS date_id,
       buy_rate, sell_rate, quoted_at
FROM refined
WHERE CAST(quoted_at AS DATE) BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
