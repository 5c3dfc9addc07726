-- FX fact rows straight from the raw feed: quote day inside the calendar, with both rates.
WITH refined AS (
    SELECT CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS buy_rate,
           CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS sell_rate,
           CAST(CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END AS DATE) AS quote_date
    FROM fx_quotes_raw
)
SELECT CAST(date_diff('day', DATE '2009-01-01', quote_date) + 1 AS BIGINT) AS date_id,
       buy_rate, sell_rate
FROM refined
WHERE quote_date BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
