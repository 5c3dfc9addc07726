-- FX fact: every staged FX row dated inside the calendar, with its day id and both rates.
SELECT CAST(date_diff('day', DATE '2009-01-01', Data) + 1 AS BIGINT) AS date_id,
       CotacaoCompra AS buy_rate, CotacaoVenda AS sell_rate
FROM stg_fx
WHERE Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
