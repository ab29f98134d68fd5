WITH whole_feed AS (
    SELECT * FROM order_feed
), order_feed AS (
    SELECT *
    FROM whole_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY feed_row) = 1
)
SELECT * FROM {{ category_kpis }}
