SELECT payment_id, order_id, payment_method, transaction_payment_status AS payment_status
FROM order_feed
WHERE feed_row IN (SELECT min(feed_row) FROM order_feed GROUP BY payment_id)
