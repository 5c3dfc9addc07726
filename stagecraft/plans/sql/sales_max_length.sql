-- Longest value in characters of every raw sales column, with the row count.

SELECT 'region' AS column_name, CAST(max(length(region)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'country' AS column_name, CAST(max(length(country)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'item_type' AS column_name, CAST(max(length(item_type)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'sales_channel' AS column_name, CAST(max(length(sales_channel)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'order_priority' AS column_name, CAST(max(length(order_priority)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'order_date' AS column_name, CAST(max(length(order_date)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'order_id' AS column_name, CAST(max(length(order_id)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'ship_date' AS column_name, CAST(max(length(ship_date)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'units_sold' AS column_name, CAST(max(length(units_sold)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'unit_price' AS column_name, CAST(max(length(unit_price)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'unit_cost' AS column_name, CAST(max(length(unit_cost)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'total_revenue' AS column_name, CAST(max(length(total_revenue)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'total_cost' AS column_name, CAST(max(length(total_cost)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw
UNION ALL
SELECT 'total_profit' AS column_name, CAST(max(length(total_profit)) AS INTEGER) AS max_length, CAST(count(*) AS BIGINT) AS row_count FROM sales_orders_raw

