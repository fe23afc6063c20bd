SELECT 'order_items' AS table_name, count(*) AS invalid_rows
FROM items WHERE price <= 0 OR freight_value < 0
UNION ALL SELECT 'orders', count(*)
FROM order_rows
WHERE least(order_approved_at, order_delivered_customer_date) < order_purchase_timestamp
UNION ALL SELECT 'geolocation', count(*)
FROM points WHERE lat NOT BETWEEN -33.75 AND 5.27 OR lng NOT BETWEEN -73.98 AND -34.79
