-- The raw quote rows, unchanged.
SELECT cotacaoCompra, cotacaoVenda, dataHoraCotacao FROM fx_quotes_raw
