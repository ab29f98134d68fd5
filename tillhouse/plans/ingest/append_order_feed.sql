SELECT order_date::DATE AS order_day, nullif(category, '') AS category, count(*) AS line_count,
       count(DISTINCT order_id) AS orders, sum(total_amount)::DECIMAL(18, 2) AS amount_sum,
       max(feed_row) AS last_feed_row
FROM order_feed
GROUP BY 1, 2
