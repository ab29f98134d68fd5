WITH dated (table_name, feed_day) AS (
    SELECT 'order_feed', order_date::DATE FROM order_feed
    UNION ALL SELECT 'delivery_feed', status_timestamp::DATE FROM delivery_feed
    UNION ALL SELECT 'support_interactions', interaction_ts::DATE FROM support_interactions
    UNION ALL SELECT 'store_events', created_at::DATE FROM store_events
), calendar AS (
    SELECT table_name, unnest(generate_series(min(feed_day), max(feed_day), INTERVAL 1 DAY))::DATE AS feed_day
    FROM dated
    GROUP BY table_name
), days AS (
    SELECT table_name, feed_day, count(dated.feed_day) AS row_count,
           CASE WHEN count(*) OVER week = 7 THEN sum(row_count) OVER week END AS earlier
    FROM calendar
    LEFT JOIN dated USING (table_name, feed_day)
    GROUP BY table_name, feed_day
    WINDOW week AS (PARTITION BY table_name ORDER BY feed_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT table_name, feed_day, row_count, earlier / 7 AS baseline,
       2 * abs(7 * row_count - earlier) > earlier AS is_anomaly
FROM days
