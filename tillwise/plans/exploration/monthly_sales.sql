WITH months AS (
    SELECT
        date_trunc('month', order_purchase_timestamp)::TIMESTAMP AS mes,
        strftime(mes, '%b/%Y') AS month_label,
        count(DISTINCT order_id) AS total_orders,
        count(order_item_id) AS total_items,
        round(sum(price), 2)::DOUBLE AS total_revenue,
        round(avg(price)::DECIMAL(38, 9), 2)::DOUBLE AS avg_price
    FROM order_rows LEFT JOIN items USING (order_id)
    WHERE order_status = 'delivered' AND mes IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    total_revenue IS NOT NULL AND row_number() OVER (ORDER BY total_revenue DESC, mes) = 1
        AS is_peak,
    avg(avg_price) OVER () AS mean_avg_price
FROM months
