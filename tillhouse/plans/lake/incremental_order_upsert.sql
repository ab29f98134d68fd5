WITH loaded AS (
    SELECT *, CASE WHEN updated_at <= TIMESTAMPTZ '2025-03-01 00:00:00+00' THEN 1
                   WHEN updated_at <= TIMESTAMPTZ '2025-05-01 00:00:00+00' THEN 2 ELSE 3 END AS run
    FROM order_feed
    WHERE updated_at IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT order_id, product_id, order_level_payment_status AS order_status, total_amount::DECIMAL(18, 2) AS total_amount,
       price::DECIMAL(18, 2) AS price, quantity, updated_at,
       min(run) OVER pair AS first_run, max(run) OVER pair AS last_run
FROM loaded
WINDOW pair AS (PARTITION BY order_id, product_id)
QUALIFY row_number() OVER (pair ORDER BY updated_at DESC, feed_row DESC) = 1
