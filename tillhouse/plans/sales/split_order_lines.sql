SELECT feed_row, order_id, customer_id, product_id, order_date, total_amount::DECIMAL(18, 2) AS total_amount,
       order_level_payment_status AS order_status
FROM order_feed
