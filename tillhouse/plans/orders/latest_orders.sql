SELECT order_id, customer_id, order_date, total_amount::DECIMAL(18, 2) AS total_amount,
       order_level_payment_status AS order_status, channel, currency, updated_at, feed_row
FROM {{ newest_order_rows }}
