SELECT order_id, category, nullif(distributor_id, '') AS distributor_id, delivery_zone, actual_delivery_date,
       sla_due_date, (actual_delivery_date - sla_due_date)::INT AS delay_days
FROM {{ fact_order_items }}
JOIN delivery_feed USING (order_id)
WHERE actual_delivery_date > sla_due_date AND actual_delivery_date >= DATE '2025-06-28'
