WITH delivered AS (
    SELECT category,
           avg(CASE WHEN actual_delivery_date <= sla_due_date THEN 1 ELSE 0 END) AS sla_adherence_rate,
           avg(greatest(actual_delivery_date - sla_due_date, 0)) AS avg_delay_days,
           sum(greatest(actual_delivery_date - sla_due_date, 0))::BIGINT AS total_delay_days,
           avg(CASE WHEN distributor_id <> '' THEN 0 ELSE 1 END) AS unlinked_order_pct
    FROM {{ fact_order_items }}
    LEFT JOIN delivery_feed USING (order_id)
    WHERE EXISTS (SELECT 1 FROM delivery_feed)
    GROUP BY category
)
SELECT m.*, total_revenue::DOUBLE / nullif(orders, 0) AS average_order_value, d.* EXCLUDE (category),
       (25 * total_delay_days)::DECIMAL(18, 2) AS delay_penalty_amount
FROM {{ order_metrics }} m
LEFT JOIN delivered d ON d.category IS NOT DISTINCT FROM m.category
