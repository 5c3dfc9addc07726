-- Distinct non-NULL asset names over market (rank 1) and activity (rank 2) staging.
SELECT asset, CAST(min(source_rank) AS INTEGER) AS source_rank FROM (
    SELECT Criptomoeda AS asset, 1 AS source_rank FROM stg_market
    UNION ALL
    SELECT Criptomoeda AS asset, 2 AS source_rank FROM stg_activity
) WHERE asset IS NOT NULL GROUP BY asset
