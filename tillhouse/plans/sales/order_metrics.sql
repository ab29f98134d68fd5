SELECT category, count(DISTINCT order_id) AS orders, sum(total_amount)::DECIMAL(18, 2) AS total_revenue
FROM {{ fact_order_items }}
GROUP BY category
