WITH checks (check_name, failures) AS (
    SELECT 'empty_table', (count(*) = 0)::BIGINT FROM order_feed
    UNION ALL SELECT 'null_order_id', count(*) FROM order_feed WHERE order_id IS NULL
    UNION ALL SELECT 'null_customer_id', count(*) FROM order_feed WHERE customer_id IS NULL
    UNION ALL SELECT 'null_order_date', count(*) FROM order_feed WHERE order_date IS NULL
    UNION ALL SELECT 'null_total_amount', count(*) FROM order_feed WHERE total_amount IS NULL
    UNION ALL SELECT 'duplicate_order_product', count(*) - count(DISTINCT (order_id, product_id)) FROM order_feed
    UNION ALL SELECT 'negative_total_amount', count(*) FROM order_feed WHERE total_amount < 0
)
SELECT *, failures = 0 AS passed FROM checks
