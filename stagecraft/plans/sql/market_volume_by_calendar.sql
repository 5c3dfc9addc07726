-- Market fact rows (named, inside 2009-2024) totalled by year, quarter and weekday label.
SELECT strftime(Data, '%Y') AS year,
       ['Primeiro', 'Segundo', 'Terceiro', 'Quarto'][quarter(Data)] AS quarter_name,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(Data) + 1] AS weekday_name,
       count(*) AS market_rows,
       CAST(sum(Volume) AS DECIMAL(38,8)) AS volume,
       CAST(sum(CASE WHEN regexp_full_match(QtdeTransacoes, '[+-]?[0-9]+(\.0+)?')
                     THEN TRY_CAST(regexp_extract(QtdeTransacoes, '^[+-]?[0-9]+') AS BIGINT) END) AS BIGINT) AS trade_count
FROM stg_market
WHERE Criptomoeda IS NOT NULL AND Data BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
GROUP BY ALL
