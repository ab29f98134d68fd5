WITH broken (child_table, column_name, missing_id) AS (
    SELECT 'order_feed', 'customer_id', customer_id FROM order_feed ANTI JOIN customers_source USING (customer_id)
    UNION ALL SELECT 'loyalty_affinity', 'customer_id', customer_id
        FROM loyalty_affinity ANTI JOIN customers_source USING (customer_id)
    UNION ALL SELECT 'reminder_preferences', 'customer_id', customer_id
        FROM reminder_preferences ANTI JOIN customers_source USING (customer_id)
    UNION ALL SELECT 'order_feed', 'product_id', product_id FROM order_feed ANTI JOIN product_catalog USING (product_id)
    UNION ALL SELECT 'loyalty_affinity', 'product_id', product_id
        FROM loyalty_affinity ANTI JOIN product_catalog USING (product_id)
    UNION ALL SELECT 'delivery_feed', 'order_id', order_id FROM delivery_feed ANTI JOIN order_feed USING (order_id)
    UNION ALL SELECT 'support_interactions', 'order_id', order_id
        FROM support_interactions ANTI JOIN order_feed USING (order_id)
)
SELECT *, count(*) AS row_count FROM broken WHERE missing_id IS NOT NULL GROUP BY ALL
