-- Per quote day: quotes and the range of each rate.
WITH rows AS (
    SELECT CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS buy_rate,
           CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS sell_rate,
           CAST(CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END AS DATE) AS quote_date
    FROM fx_quotes_raw
)
SELECT quote_date, CAST(count(*) AS BIGINT) AS quote_count,
       min(buy_rate) AS min_buy_rate, max(buy_rate) AS max_buy_rate,
       min(sell_rate) AS min_sell_rate, max(sell_rate) AS max_sell_rate
FROM rows WHERE quote_date IS NOT NULL GROUP BY quote_date
