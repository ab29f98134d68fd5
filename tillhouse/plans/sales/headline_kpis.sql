WITH placed AS (
    SELECT order_date::DATE AS kpi_day, coalesce(total_amount, 0) AS amount, coalesce(discount_amount, 0) AS discount,
           CASE WHEN order_level_payment_status = 'Refunded' THEN 1 ELSE 0 END AS refunded,
           (SELECT min(CASE WHEN actual_delivery_ts <= promised_delivery_ts THEN 1 ELSE 0 END)
            FROM delivery_feed d WHERE d.order_id = o.order_id) AS fulfilled
    FROM {{ newest_order_rows }} o
    WHERE order_date IS NOT NULL
), days AS (
    SELECT kpi_day, count(*) AS orders, sum(amount)::DECIMAL(18, 2) AS gross_revenue,
           sum(discount)::DECIMAL(18, 2) AS discounts, sum(refunded * (amount - discount))::DECIMAL(18, 2) AS refunds,
           round((gross_revenue - discounts - refunds) * 0.08, 2)::DECIMAL(18, 2) AS taxes,
           (gross_revenue - discounts - refunds - taxes)::DECIMAL(18, 2) AS net_revenue,
           avg(fulfilled) AS fulfilment_sla, avg(refunded) FILTER (fulfilled IS NOT NULL) AS return_rate
    FROM placed
    GROUP BY kpi_day
), starts AS (
    SELECT session_start::DATE AS kpi_day, count(*) AS sessions FROM {{ stream_visit_sessions }} GROUP BY ALL
), creations AS (
    SELECT created_at::DATE AS kpi_day, count(*) AS created
    FROM store_events
    WHERE customer_id IS NOT NULL AND event_type = 'order_create'
    GROUP BY ALL
)
SELECT days.*, coalesce(created, 0) / sessions AS conversion_rate
FROM days
LEFT JOIN starts USING (kpi_day)
LEFT JOIN creations USING (kpi_day)
