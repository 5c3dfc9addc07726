-- Monthly totals of the market, activity and news facts by asset, each totalled on its own.
WITH known AS (
    SELECT Criptomoeda AS asset FROM stg_market UNION SELECT Criptomoeda FROM stg_activity
), parts AS (
    SELECT Criptomoeda AS asset, date_trunc('month', Data) AS m, count(*) AS market_rows, sum(Volume) AS volume,
           CAST(sum(Fechamento) AS DOUBLE) / nullif(count(Fechamento), 0) AS avg_close, NULL AS tweet_count, 0 AS news_count
    FROM stg_market WHERE Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31' GROUP BY ALL
    UNION ALL
    SELECT Criptomoeda, date_trunc('month', Data), 0, NULL, NULL, sum(QtdeTweets), 0
    FROM stg_activity WHERE Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31' GROUP BY ALL
    UNION ALL
    SELECT Criptomoeda, date_trunc('month', Data), 0, NULL, NULL, NULL, count(*)
    FROM stg_news WHERE Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31' GROUP BY ALL
)
SELECT asset, strftime(m, '%Y') AS year, strftime(m, '%m') AS month, CAST(sum(market_rows) AS BIGINT) AS market_rows,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume, max(avg_close) AS avg_close,
       CAST(sum(tweet_count) AS BIGINT) AS tweet_count, CAST(sum(news_count) AS BIGINT) AS news_count
FROM parts SEMI JOIN known USING (asset)
GROUP BY asset, m
