-- Orders delivered in one version, with ids of their text values and calendar days.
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
    SELECT DISTINCT * FROM staged WHERE order_id IS NOT NULL
), single AS (
    SELECT order_id FROM versions GROUP BY order_id HAVING count(*) = 1
), region_dim AS (
    SELECT region, row_number() OVER (ORDER BY region) AS region_id FROM (SELECT DISTINCT region FROM staged WHERE region IS NOT NULL)
), country_dim AS (
    SELECT country, row_number() OVER (ORDER BY country) AS country_id FROM (SELECT DISTINCT country FROM staged WHERE country IS NOT NULL)
), item_type_dim AS (
    SELECT item_type, row_number() OVER (ORDER BY item_type) AS item_type_id FROM (SELECT DISTINCT item_type FROM staged WHERE item_type IS NOT NULL)
), sales_channel_dim AS (
    SELECT sales_channel, row_number() OVER (ORDER BY sales_channel) AS sales_channel_id FROM (SELECT DISTINCT sales_channel FROM staged WHERE sales_channel IS NOT NULL)
), order_priority_dim AS (
    SELECT order_priority, row_number() OVER (ORDER BY order_priority) AS order_priority_id FROM (SELECT DISTINCT order_priority FROM staged WHERE order_priority IS NOT NULL)
)
SELECT order_id,
       CASE WHEN order_date BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
            THEN date_diff('day', DATE '2009-01-01', order_date) + 1 END AS order_date_id,
       CASE WHEN ship_date BETWEEN DATE '2009-01-01' AND DATE '2024-12-31'
            THEN date_diff('day', DATE '2009-01-01', ship_date) + 1 END AS ship_date_id,
       region_id, country_id, item_type_id, sales_channel_id, order_priority_id,
       units_sold, unit_price, unit_cost, total_revenue, total_cost, total_profit
FROM versions JOIN single USING (order_id)
LEFT JOIN region_dim USING (region)
LEFT JOIN country_dim USING (country)
LEFT JOIN item_type_dim USING (item_type)
LEFT JOIN sales_channel_dim USING (sales_channel)
LEFT JOIN order_priority_dim USING (order_priority)
