-- Staged rows each fact load drops: unknown (or NULL) asset first, else a date outside
-- 2009-01-01 .. 2024-12-31 (NULL dates included).
WITH names AS (
    SELECT DISTINCT Criptomoeda AS asset FROM stg_market WHERE Criptomoeda IS NOT NULL
    UNION
    SELECT DISTINCT Criptomoeda AS asset FROM stg_activity WHERE Criptomoeda IS NOT NULL
), rows_with_reason AS (
    SELECT 'fact_market' AS fact_name, Criptomoeda AS asset, Data FROM stg_market
    UNION ALL SELECT 'fact_activity', Criptomoeda, Data FROM stg_activity
    UNION ALL SELECT 'fact_news', Criptomoeda, Data FROM stg_news
), classified AS (
    SELECT fact_name,
           CASE WHEN asset IS NULL OR asset NOT IN (SELECT asset FROM names) THEN 'unknown_asset'
                WHEN Data IS NULL OR Data NOT BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
                THEN 'date_outside_calendar' END AS reason
    FROM rows_with_reason
    UNION ALL
    SELECT 'fact_fx',
           CASE WHEN Data IS NULL OR Data NOT BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
                THEN 'date_outside_calendar' END
    FROM stg_fx
)
SELECT fact_name, reason, CAST(count(*) AS BIGINT) AS dropped_rows
FROM classified WHERE reason IS NOT NULL GROUP BY fact_name, reason
