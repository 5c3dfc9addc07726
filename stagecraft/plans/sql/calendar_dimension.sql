-- The default calendar: one row per day from 2009-01-01 to 2024-12-31.
SELECT CAST(date_diff('day', DATE '2009-01-01', d) + 1 AS BIGINT) AS date_id,
       CAST(d AS DATE) AS date,
       lpad(CAST(day(d) AS VARCHAR), 2, '0') AS day,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(d) + 1] AS weekday_name,
       lpad(CAST(month(d) AS VARCHAR), 2, '0') AS month,
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
        'Setembro', 'Outubro', 'Novembro', 'Dezembro'][month(d)] AS month_name,
       CAST(quarter(d) AS INTEGER) AS quarter,
       ['Primeiro', 'Segundo', 'Terceiro', 'Quarto'][quarter(d)] AS quarter_name,
       CAST(year(d) AS VARCHAR) AS year,
       strftime(d, '%Y%m%d') AS date_key
FROM range(DATE '2009-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
