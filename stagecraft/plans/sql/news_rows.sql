-- The news staging rows, unchanged.
SELECT Criptomoeda, Data, Noticia FROM stg_news
