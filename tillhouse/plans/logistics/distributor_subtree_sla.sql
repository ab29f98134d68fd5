WITH RECURSIVE placed AS {{ distributor_hierarchy }}, network AS (
    SELECT distributor_id AS head, hierarchy_depth, distributor_id AS member FROM placed
    UNION ALL
    SELECT n.head, n.hierarchy_depth, p.distributor_id
    FROM network n
    JOIN placed p ON p.parent_distributor_id = n.member
)
SELECT head AS distributor_id, hierarchy_depth, count(DISTINCT member) AS network_size,
       count(sla_due_date) AS total_deliveries,
       count(*) FILTER (actual_delivery_date <= sla_due_date) AS sla_met_deliveries,
       sla_met_deliveries / nullif(total_deliveries, 0) AS sla_adherence_rate,
       (25 * sum(greatest(actual_delivery_date - sla_due_date, 0)))::DECIMAL(18, 2) AS delay_penalty_amount
FROM network
LEFT JOIN delivery_feed d ON d.distributor_id = member AND sla_due_date IS NOT NULL
GROUP BY head, hierarchy_depth
