WITH settings AS (
    SELECT * FROM reminder_preferences
    WHERE preference_id IN (SELECT max(preference_id) FROM reminder_preferences GROUP BY customer_id, product_id)
)
SELECT feed_row, md5(concat(customer_id, '-', product_id, '-', order_id)) AS recommendation_id,
       customer_id, order_id, product_id, coalesce(segment, 'generalist') AS loyalty_segment,
       (CASE WHEN NOT isnan(affinity_score) THEN affinity_score ELSE 0.5 END) * 0.7 + quantity::DOUBLE * 0.2
           + (CASE WHEN order_date IS NULL THEN 0 ELSE 0.1 END)::DOUBLE AS recommendation_score,
       CASE WHEN recommendation_score > 1.5 THEN 'prioritised' ELSE 'pending' END AS recommendation_status,
       coalesce(reminder_frequency, 'weekly') AS reminder_frequency,
       coalesce(preferred_channel, 'email') AS preferred_channel,
       CASE WHEN recommendation_score < 0 THEN NULL WHEN recommendation_score <= 1 THEN 'bronze'
            WHEN recommendation_score <= 1.5 THEN 'silver' WHEN recommendation_score <= 3 THEN 'gold' END
           AS discount_tier,
       CASE discount_tier WHEN 'bronze' THEN 'show_loyalty_badge' WHEN 'silver' THEN 'send_reminder'
            WHEN 'gold' THEN 'offer_discount' END AS next_best_action
FROM order_feed
LEFT JOIN product_catalog USING (product_id)
LEFT JOIN settings USING (customer_id, product_id)
