WITH rules (table_name, column_name) AS (
    VALUES ('customers_source', 'customer_id'), ('customers_source', 'email'), ('product_catalog', 'product_id'),
           ('delivery_feed', 'delivery_id'), ('delivery_feed', 'order_id'), ('support_interactions', 'interaction_id')
), seen (column_name, n) AS (
    SELECT 'customer_id', count(customer_id) FROM customers_source GROUP BY customer_id
    UNION ALL SELECT 'email', count(email) FROM customers_source GROUP BY lower(email)
    UNION ALL SELECT 'product_id', count(product_id) FROM product_catalog GROUP BY product_id
    UNION ALL SELECT 'delivery_id', count(delivery_id) FROM delivery_feed GROUP BY delivery_id
    UNION ALL SELECT 'order_id', count(order_id) FROM delivery_feed GROUP BY order_id
    UNION ALL SELECT 'interaction_id', count(interaction_id) FROM support_interactions GROUP BY interaction_id
)
SELECT table_name, column_name, count(*) FILTER (n > 1) AS repeated_keys,
       sum(greatest(n - 1, 0))::BIGINT AS surplus_rows, repeated_keys = 0 AS passed
FROM rules
LEFT JOIN seen USING (column_name)
GROUP BY table_name, column_name
