-- Asset dimension: distinct market names (rank 1), then names only activity staging has
-- (rank 2); ids from 1 in (rank, binary name) order. NULL names are dropped.
WITH names AS (
    SELECT Criptomoeda AS asset, 1 AS source_rank FROM stg_market WHERE Criptomoeda IS NOT NULL
    UNION ALL
    SELECT Criptomoeda AS asset, 2 AS source_rank FROM stg_activity WHERE Criptomoeda IS NOT NULL
), ranked AS (
    SELECT asset, min(source_rank) AS source_rank FROM names GROUP BY asset
)
SELECT CAST(row_number() OVER (ORDER BY source_rank, asset) AS BIGINT) AS asset_id, asset
FROM ranked
