-- Trade counts written as floats, parsed after dropping an all-zero fraction.
SELECT QtdeTransacoes AS trade_count_text,
       CASE WHEN regexp_full_match(QtdeTransacoes, '[+-]?[0-9]+(\.0+)?')
            THEN TRY_CAST(regexp_extract(QtdeTransacoes, '^[+-]?[0-9]+') AS BIGINT) END AS trade_count
FROM stg_market
