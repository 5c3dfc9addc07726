-- The closing quote of each day: latest time, then higher buy rate, then higher sell rate.
WITH refined AS (
SELECT CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS buy_rate,
       CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS sell_rate,
       CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END AS quoted_at
FROM fx_quotes_raw
), ranked AS (
    SELECT CAST(quoted_at AS DATE) AS quote_date, quoted_at AS closed_at, buy_rate, sell_rate,
           row_number() OVER (PARTITION BY CAST(quoted_at AS DATE)
                              ORDER BY quoted_at DESC, buy_rate DESC NULLS LAST,
                                       sell_rate DESC NULLS LAST) AS rn
    FROM refined WHERE quoted_at IS NOT NULL
)
SELECT quote_date, closed_at, buy_rate, sell_rate FROM ranked WHERE rn = 1
