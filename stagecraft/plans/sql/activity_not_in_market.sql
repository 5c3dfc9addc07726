-- Activity rows whose name is NOT IN the market names, under SQL three-valued logic.
SELECT Criptomoeda AS asset, Data AS activity_date
FROM stg_activity
WHERE Criptomoeda NOT IN (SELECT Criptomoeda FROM stg_market)
