SELECT CASE WHEN d.distributor_id <> '' THEN d.distributor_id ELSE 'UNASSIGNED' END AS distributor_id,
       delivery_zone, coalesce(actual_delivery_date, sla_due_date) AS delivery_day,
       count(*) AS total_deliveries, count(*) FILTER (actual_delivery_date <= sla_due_date) AS sla_met_deliveries,
       sla_met_deliveries / total_deliveries AS sla_adherence_rate,
       sum(greatest(actual_delivery_date - sla_due_date, 0))::BIGINT AS total_delay_days,
       total_delay_days / total_deliveries AS avg_delay_days,
       avg(CASE WHEN d.distributor_id <> '' THEN 0 ELSE 1 END) AS unlinked_order_pct,
       (25 * total_delay_days)::DECIMAL(18, 2) AS delay_penalty_amount
FROM delivery_feed d
WHERE sla_due_date IS NOT NULL
GROUP BY 1, 2, 3
