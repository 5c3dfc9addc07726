-- The raw sales rows, unchanged.
SELECT * FROM sales_orders_raw
