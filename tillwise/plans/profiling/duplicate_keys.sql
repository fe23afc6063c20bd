SELECT *, total - unique_ids AS duplicatas
FROM (
    SELECT 'customers', count(*), count(DISTINCT customer_id) FROM raw_customers
    UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM raw_products
    UNION ALL SELECT 'sellers', count(*), count(DISTINCT seller_id) FROM raw_sellers
) AS counts (tabela, total, unique_ids)
