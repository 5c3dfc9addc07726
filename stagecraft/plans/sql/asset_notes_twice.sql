-- Every asset dimension row twice, with a NULL note.
WITH names AS (
    SELECT Criptomoeda AS asset, 1 AS source_rank FROM stg_market WHERE Criptomoeda IS NOT NULL
    UNION ALL
    SELECT Criptomoeda AS asset, 2 AS source_rank FROM stg_activity WHERE Criptomoeda IS NOT NULL
), ranked AS (
    SELECT asset, min(source_rank) AS source_rank FROM names GROUP BY asset
), dim_asset AS (
    SELECT CAST(row_number() OVER (ORDER BY source_rank, asset) AS BIGINT) AS asset_id, asset FROM ranked
)
SELECT asset_id, asset, CAST(NULL AS VARCHAR) AS note FROM dim_asset
UNION ALL
SELECT asset_id, asset, CAST(NULL AS VARCHAR) AS note FROM dim_asset
