-- Order dates read day-first with one- or two-digit day and month.
SELECT order_date AS order_date_text,
       CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date
FROM sales_orders_raw
