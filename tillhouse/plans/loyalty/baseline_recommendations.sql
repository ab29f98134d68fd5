SELECT md5(concat(customer_id, '-', product_id, '-', order_id)) AS recommendation_id, customer_id, order_id, product_id,
       sum(coalesce(quantity, 1))::BIGINT AS quantity, max(order_date) AS recommendation_created_at,
       'generalist' AS loyalty_segment, 'pending' AS recommendation_status, 0.75::DOUBLE AS recommendation_score,
       'weekly' AS reminder_frequency, 'email' AS preferred_channel, 'silver' AS discount_tier,
       'send_reminder' AS next_best_action
FROM order_feed
GROUP BY customer_id, order_id, product_id
