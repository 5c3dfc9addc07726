-- Raw sales rows with a present value that staging turns into NULL, naming those columns.
WITH raw AS (
    SELECT row_number() OVER () AS rid, * FROM sales_orders_raw
), staged AS (
    SELECT rid, CASE WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(regexp_replace(order_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(order_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(ship_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE) END AS ship_date,
           CASE WHEN regexp_full_match(units_sold, '[+-]?[0-9]+') THEN TRY_CAST(units_sold AS INTEGER) END AS units_sold,
           CASE WHEN regexp_full_match(replace(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(unit_price, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS unit_price,
           CASE WHEN regexp_full_match(replace(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(unit_cost, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS unit_cost,
           CASE WHEN regexp_full_match(replace(regexp_replace(total_revenue, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_revenue, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_revenue,
           CASE WHEN regexp_full_match(replace(regexp_replace(total_cost, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_cost, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_cost,
           CASE WHEN regexp_full_match(replace(regexp_replace(total_profit, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(regexp_replace(total_profit, '^\s+|\s+$', '', 'g'), ',', '.') AS DECIMAL(18,2)) END AS total_profit
    FROM raw
), flagged AS (
    SELECT r.region, r.country, r.item_type, r.sales_channel, r.order_priority, r.order_date,
           r.order_id, r.ship_date, r.units_sold, r.unit_price, r.unit_cost, r.total_revenue,
           r.total_cost, r.total_profit,
           concat_ws(', ', CASE WHEN NOT (regexp_replace(coalesce(r.order_date, ''), '^\s+|\s+$', '', 'g') = '') AND s.order_date IS NULL THEN 'order_date' END, CASE WHEN NOT (regexp_replace(coalesce(r.order_id, ''), '^\s+|\s+$', '', 'g') = '') AND s.order_id IS NULL THEN 'order_id' END, CASE WHEN NOT (regexp_replace(coalesce(r.ship_date, ''), '^\s+|\s+$', '', 'g') = '') AND s.ship_date IS NULL THEN 'ship_date' END, CASE WHEN NOT (regexp_replace(coalesce(r.units_sold, ''), '^\s+|\s+$', '', 'g') = '') AND s.units_sold IS NULL THEN 'units_sold' END, CASE WHEN NOT (regexp_replace(coalesce(r.unit_price, ''), '^\s+|\s+$', '', 'g') = '') AND s.unit_price IS NULL THEN 'unit_price' END, CASE WHEN NOT (regexp_replace(coalesce(r.unit_cost, ''), '^\s+|\s+$', '', 'g') = '') AND s.unit_cost IS NULL THEN 'unit_cost' END, CASE WHEN NOT (regexp_replace(coalesce(r.total_revenue, ''), '^\s+|\s+$', '', 'g') = '') AND s.total_revenue IS NULL THEN 'total_revenue' END, CASE WHEN NOT (regexp_replace(coalesce(r.total_cost, ''), '^\s+|\s+$', '', 'g') = '') AND s.total_cost IS NULL THEN 'total_cost' END, CASE WHEN NOT (regexp_replace(coalesce(r.total_profit, ''), '^\s+|\s+$', '', 'g') = '') AND s.total_profit IS NULL THEN 'total_profit' END) AS failed_columns
    FROM raw r JOIN staged s USING (rid)
)
SELECT * FROM flagged WHERE failed_columns <> ''
