-- Activity fact: staged activity rows resolved to calendar day id and asset id (exact name).
WITH names AS (
    SELECT Criptomoeda AS asset, 1 AS source_rank FROM stg_market WHERE Criptomoeda IS NOT NULL
    UNION ALL
    SELECT Criptomoeda AS asset, 2 AS source_rank FROM stg_activity WHERE Criptomoeda IS NOT NULL
), ranked AS (
    SELECT asset, min(source_rank) AS source_rank FROM names GROUP BY asset
), dim_asset AS (
    SELECT row_number() OVER (ORDER BY source_rank, asset) AS asset_id, asset FROM ranked
)
SELECT CAST(date_diff('day', DATE '2009-01-01', a.Data) + 1 AS BIGINT) AS date_id,
       CAST(d.asset_id AS BIGINT) AS asset_id,
       a.QtdeTweets AS tweet_count, a.QtdeTransacoes AS transaction_count,
       a.QtdeTrends AS trend_score, a.PrecoMedio AS avg_price
FROM stg_activity a JOIN dim_asset d ON a.Criptomoeda = d.asset
WHERE a.Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
