-- Each named market close with the mean sell rate of the latest day on or before its own.
WITH rates AS (
    SELECT Data AS rate_date, avg(CAST(CotacaoVenda AS DOUBLE)) AS usd_rate
    FROM stg_fx WHERE Data IS NOT NULL AND CotacaoVenda IS NOT NULL GROUP BY Data
)
SELECT m.Criptomoeda AS asset, m.Data AS date, m.Fechamento AS close_usd, r.rate_date, r.usd_rate,
       CAST(m.Fechamento AS DOUBLE) * r.usd_rate AS close_brl
FROM stg_market m ASOF LEFT JOIN rates r ON m.Data >= r.rate_date
WHERE m.Criptomoeda IS NOT NULL AND m.Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
