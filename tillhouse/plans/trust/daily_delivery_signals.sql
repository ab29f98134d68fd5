SELECT coalesce(actual_delivery_ts, placed)::DATE AS metric_date, count(DISTINCT o.order_id) AS orders_count,
       count(d.order_id) AS deliveries_count,
       count(*) FILTER (actual_delivery_ts <= promised_delivery_ts) / nullif(deliveries_count, 0)
           AS on_time_delivery_rate
FROM (SELECT order_id, min(order_date) AS placed FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL) o
LEFT JOIN delivery_feed d ON d.order_id = o.order_id
WHERE metric_date IS NOT NULL
GROUP BY 1
