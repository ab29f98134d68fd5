WITH purchases AS (
    SELECT * FROM {{ newest_item_rows }}
    WHERE customer_id IS NOT NULL AND order_date >= TIMESTAMPTZ '2025-05-17 00:00:00+00'
), favourites AS (
    SELECT customer_id, first(category ORDER BY n DESC, category) AS top_category
    FROM (SELECT customer_id, category, count(*) AS n FROM purchases WHERE category IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id
), totals AS (
    SELECT customer_id, sum(coalesce(price, 0) * coalesce(quantity, 1))::DECIMAL(18, 2) AS spent,
           count(DISTINCT order_id) AS n, max(order_date) AS last_purchase
    FROM purchases
    GROUP BY customer_id
)
SELECT customer_id, spent AS total_spent_30d, n AS purchase_frequency_30d, last_purchase, top_category,
       CASE WHEN spent >= 500 THEN 'high_value' WHEN spent >= 200 THEN 'growth'
            WHEN spent >= 100 THEN 'emerging' ELSE 'nurture' END AS segment,
       CASE WHEN spent >= 500 OR n >= 6 THEN 'tier_1' WHEN spent >= 250 OR n >= 4 THEN 'tier_2'
            WHEN spent >= 100 OR n >= 2 THEN 'tier_3' ELSE 'welcome' END AS discount_tier
FROM totals
LEFT JOIN favourites USING (customer_id)
