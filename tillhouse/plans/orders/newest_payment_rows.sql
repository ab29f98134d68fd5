-- The newest feed row of each order and payment.
SELECT *
FROM order_feed
WHERE order_id IS NOT NULL AND payment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_id ORDER BY updated_at DESC NULLS LAST, feed_row DESC) = 1
