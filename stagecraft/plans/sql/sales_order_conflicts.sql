-- Order ids delivered with differing content: rows, versions and the columns that differ.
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
), versions AS (
    SELECT *, count(*) AS copies FROM staged WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS version_count,
       concat_ws(', ',
           CASE WHEN count(DISTINCT region) + CAST(count(region) < count(*) AS INTEGER) > 1 THEN 'region' END,
           CASE WHEN count(DISTINCT country) + CAST(count(country) < count(*) AS INTEGER) > 1 THEN 'country' END,
           CASE WHEN count(DISTINCT item_type) + CAST(count(item_type) < count(*) AS INTEGER) > 1 THEN 'item_type' END,
           CASE WHEN count(DISTINCT sales_channel) + CAST(count(sales_channel) < count(*) AS INTEGER) > 1 THEN 'sales_channel' END,
           CASE WHEN count(DISTINCT order_priority) + CAST(count(order_priority) < count(*) AS INTEGER) > 1 THEN 'order_priority' END,
           CASE WHEN count(DISTINCT order_date) + CAST(count(order_date) < count(*) AS INTEGER) > 1 THEN 'order_date' END,
           CASE WHEN count(DISTINCT ship_date) + CAST(count(ship_date) < count(*) AS INTEGER) > 1 THEN 'ship_date' END,
           CASE WHEN count(DISTINCT units_sold) + CAST(count(units_sold) < count(*) AS INTEGER) > 1 THEN 'units_sold' END,
           CASE WHEN count(DISTINCT unit_price) + CAST(count(unit_price) < count(*) AS INTEGER) > 1 THEN 'unit_price' END,
           CASE WHEN count(DISTINCT unit_cost) + CAST(count(unit_cost) < count(*) AS INTEGER) > 1 THEN 'unit_cost' END,
           CASE WHEN count(DISTINCT total_revenue) + CAST(count(total_revenue) < count(*) AS INTEGER) > 1 THEN 'total_revenue' END,
           CASE WHEN count(DISTINCT total_cost) + CAST(count(total_cost) < count(*) AS INTEGER) > 1 THEN 'total_cost' END,
           CASE WHEN count(DISTINCT total_profit) + CAST(count(total_profit) < count(*) AS INTEGER) > 1 THEN 'total_profit' END) AS differing_columns
FROM versions GROUP BY order_id HAVING count(*) > 1
