-- Rows appended to an FX fact that already holds the dates before 2022-01-01.
SELECT CAST(date_diff('day', DATE '2009-01-01', Data) + 1 AS BIGINT) AS date_id,
       CotacaoCompra AS buy_rate, CotacaoVenda AS sell_rate
FROM stg_fx
WHERE Data BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
