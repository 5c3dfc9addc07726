-- Dense keys for the distinct non-NULL order ids, in ascending order.
WITH staged AS (
SELECT region, country, item_type, sales_channel, order_priority,
       CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS order_id,
       CASE WHEN regexp_full_match(ship_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS ship_date,
       CASE WHEN regexp_full_match(units_sold, '[+-]?[0-9]+') THEN TRY_CAST(units_sold AS INTEGER) END AS units_sold,
       CASE WHEN regexp_full_match(replace(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS unit_price,
       CASE WHEN regexp_full_match(replace(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS unit_cost,
       CASE WHEN regexp_full_match(replace(regexp_replace(total_revenue, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_revenue, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_revenue,
       CASE WHEN regexp_full_match(replace(regexp_replace(total_cost, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_cost, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_cost,
       CASE WHEN regexp_full_match(replace(regexp_replace(total_profit, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_profit, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_profit
FROM sales_orders_raw
)
SELECT order_id, CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS order_sk
FROM (SELECT DISTINCT order_id FROM staged WHERE order_id IS NOT NULL)
