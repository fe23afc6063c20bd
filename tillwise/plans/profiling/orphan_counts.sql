SELECT relacionamento, count(relation) AS registros_orfaos
FROM unnest([
    'order_items -> orders', 'order_items -> products', 'order_items -> sellers',
    'order_payments -> orders', 'order_reviews -> orders', 'orders -> customers'
]) AS relations (relacionamento)
LEFT JOIN orphans ON relation = relacionamento
GROUP BY ALL
