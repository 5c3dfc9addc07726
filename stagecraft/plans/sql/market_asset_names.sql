-- Distinct market asset names; all NULLs form one row.
SELECT DISTINCT Criptomoeda AS asset FROM stg_market
