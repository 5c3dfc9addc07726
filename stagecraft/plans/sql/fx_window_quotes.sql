-- Raw quotes whose time text starts with a real ISO date from 2024-01-05 to 2024-01-20.
SELECT cotacaoCompra, cotacaoVenda, dataHoraCotacao
FROM fx_quotes_raw
WHERE regexp_matches(dataHoraCotacao, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) BETWEEN DATE '2024-01-05' AND DATE '2024-01-20'
