-- Mean prices of the market and activity facts side by side for each asset and day.
WITH market AS (
    SELECT Criptomoeda AS asset, Data AS date, count(*) AS n, avg(CAST(PrecoMedio AS DOUBLE)) AS price
    FROM stg_market WHERE Criptomoeda IS NOT NULL AND Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31' GROUP BY ALL
), activity AS (
    SELECT Criptomoeda AS asset, Data AS date, count(*) AS n, avg(CAST(PrecoMedio AS DOUBLE)) AS price
    FROM stg_activity WHERE Criptomoeda IS NOT NULL AND Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT asset, date, coalesce(market.n, 0) AS market_rows, coalesce(activity.n, 0) AS activity_rows,
       market.price AS market_price, activity.price AS activity_price,
       market.price / nullif(activity.price, 0) AS price_ratio
FROM market FULL JOIN activity USING (asset, date)
