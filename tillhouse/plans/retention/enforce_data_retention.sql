WITH stored (table_name, layer, kept_days, data_day, customer_id) AS (
    SELECT 'landed_files', 'bronze', 30, (uploaded_at AT TIME ZONE 'UTC')::DATE, NULL FROM landed_files
    UNION ALL
    SELECT 'store_events', 'bronze', 30, (created_at AT TIME ZONE 'UTC')::DATE, customer_id FROM store_events
    UNION ALL
    SELECT 'latest_orders', 'silver', 90, (order_date AT TIME ZONE 'UTC')::DATE, customer_id FROM {{ latest_orders }}
    UNION ALL
    SELECT 'customer_trust_scores', 'gold', 400, score_date, customer_id FROM {{ customer_trust_scores }}
), forgotten AS (
    SELECT customer_id FROM store_events
    WHERE event_type = 'customer_delete' AND created_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
), fates AS (
    SELECT *, CASE WHEN customer_id IN (FROM forgotten) THEN 'erased'
                   WHEN DATE '2025-07-01' - data_day > kept_days THEN 'archived'
                   ELSE 'live' END AS fate
    FROM stored
)
SELECT table_name, data_day, layer, count(*) FILTER (fate = 'live') AS live_rows,
       count(*) FILTER (fate = 'archived') AS archived_rows, count(*) FILTER (fate = 'erased') AS erased_rows
FROM fates
GROUP BY ALL
