SELECT product_id, product_name, category, price::DECIMAL(18, 2) AS price
FROM order_feed
WHERE feed_row IN (SELECT min(feed_row) FROM order_feed GROUP BY product_id)
