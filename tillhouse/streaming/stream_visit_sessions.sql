WITH gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY customer_id ORDER BY created_at, event_id) AS gap
    FROM store_events
    WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
              OVER (PARTITION BY customer_id ORDER BY created_at, event_id) AS visit
    FROM gaps
)
SELECT customer_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'order_create') AS order_count, order_count > 0 AS converted
FROM numbered
GROUP BY customer_id, visit
