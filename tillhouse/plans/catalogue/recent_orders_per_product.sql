SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, order_id DESC)::INT AS position,
       order_id, order_date, total_amount, order_status AS payment_status
FROM (SELECT DISTINCT order_id, product_id FROM order_feed) held
JOIN {{ latest_orders }} o USING (order_id)
SEMI JOIN product_catalog USING (product_id)
QUALIFY position <= 5
