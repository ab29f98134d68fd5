SELECT l.feed_row, y.payment_id, l.order_id, l.customer_id, c.first_name, c.last_name, c.email,
       l.product_id, p.product_name, p.category, l.total_amount::DECIMAL(18, 2) AS total_amount,
       l.order_level_payment_status AS order_status, y.payment_method, y.payment_status, l.order_date
FROM order_feed l
LEFT JOIN {{ split_products }} p ON p.product_id = l.product_id
LEFT JOIN {{ split_payments }} y ON y.order_id = l.order_id
LEFT JOIN customers_source c ON c.customer_id = l.customer_id
