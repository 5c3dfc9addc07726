-- Refined quotes: rates from comma or point decimal text (white space ignored, 4 places),
-- quote time from ISO local date-time text; anything else is NULL. One row per raw row.
SELECT CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoCompra, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS buy_rate,
       CASE WHEN regexp_full_match(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(cotacaoVenda, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,4)) END AS sell_rate,
       CASE WHEN regexp_full_match(dataHoraCotacao, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(replace(dataHoraCotacao, 'T', ' ') AS TIMESTAMP) END AS quoted_at
FROM fx_quotes_raw
