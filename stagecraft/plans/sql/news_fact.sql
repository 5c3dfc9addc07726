-- News fact: news about known assets (exact name) inside the calendar, text unchanged.
WITH names AS (
    SELECT Criptomoeda AS asset, 1 AS source_rank FROM stg_market WHERE Criptomoeda IS NOT NULL
    UNION ALL
    SELECT Criptomoeda AS asset, 2 AS source_rank FROM stg_activity WHERE Criptomoeda IS NOT NULL
), ranked AS (
    SELECT asset, min(source_rank) AS source_rank FROM names GROUP BY asset
), dim_asset AS (
    SELECT row_number() OVER (ORDER BY source_rank, asset) AS asset_id, asset FROM ranked
)
SELECT CAST(d.asset_id AS BIGINT) AS asset_id,
       CAST(date_diff('day', DATE '2009-01-01', n.Data) + 1 AS BIGINT) AS date_id,
       n.Noticia AS news_text
FROM stg_news n JOIN dim_asset d ON n.Criptomoeda = d.asset
WHERE n.Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
