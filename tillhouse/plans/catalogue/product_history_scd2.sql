WITH openings AS (
    SELECT *
    FROM order_feed
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
      AND product_name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
    QUALIFY (product_name, category, price) IS DISTINCT FROM
        lag((product_name, category, price)) OVER (PARTITION BY product_id ORDER BY order_date, feed_row)
)
SELECT product_id, (row_number() OVER in_order)::INT AS version_number, product_name, category,
       price::DECIMAL(18, 2) AS price, order_date AS valid_from,
       coalesce(strftime(lead(order_date) OVER in_order - INTERVAL 1 SECOND, '%Y-%m-%d %H:%M:%S'),
                '9999-12-31 23:59:59') AS valid_to,
       lead(feed_row) OVER in_order IS NULL AS current_flag
FROM openings
WINDOW in_order AS (PARTITION BY product_id ORDER BY order_date, feed_row)
