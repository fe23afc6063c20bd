SELECT
    table_name,
    count(*) FILTER (column_name = names[1]) AS records,
    count(column_name) - count(value) AS null_cells,
    CASE WHEN table_name IN ('customers', 'orders', 'products', 'sellers')
        THEN records - count(DISTINCT value) FILTER (column_name = names[1])
    END AS duplicates,
    CASE WHEN starts_with(table_name, 'order')
        THEN (SELECT count(*) FROM orphans WHERE starts_with(relation, table_name || ' '))
    END AS orphans,
    CASE table_name
        WHEN 'order_items' THEN (SELECT count(*) FROM items WHERE price <= 0 OR freight_value < 0)
        WHEN 'orders' THEN (
            SELECT count(*) FROM order_rows
            WHERE least(order_approved_at, order_delivered_customer_date) < order_purchase_timestamp
        )
        WHEN 'geolocation' THEN (
            SELECT count(*) FROM points
            WHERE lat NOT BETWEEN -33.75 AND 5.27 OR lng NOT BETWEEN -73.98 AND -34.79
        )
    END AS invalid_rows
FROM layouts LEFT JOIN cells USING (table_name)
GROUP BY table_name
