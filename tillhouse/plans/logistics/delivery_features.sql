SELECT delivery_id, order_id, coalesce(actual_delivery_date <= sla_due_date, false) AS sla_met,
       (CASE WHEN actual_delivery_date IS NULL THEN 0
             WHEN sla_due_date IS NOT NULL THEN greatest(actual_delivery_date - sla_due_date, 0)
        END)::INT AS delay_days,
       CASE WHEN distributor_id <> '' THEN 0 ELSE 1 END AS missing_distributor_flag
FROM delivery_feed
