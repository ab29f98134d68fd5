WITH routes AS (
    SELECT actual_delivery_ts::DATE AS snapshot_date, distributor_id, stockist_id,
           avg(contains(delivery_status, 'on_time')::INT) AS share
    FROM delivery_feed
    WHERE actual_delivery_ts IS NOT NULL AND stockist_id IS NOT NULL AND distributor_id <> ''
    GROUP BY ALL
), counts AS (
    SELECT inventory_date AS snapshot_date, distributor_id, stockist_id,
           last(stockist_name ORDER BY feed_row) AS stockist_name,
           last(inventory_days_on_hand ORDER BY feed_row) AS cover
    FROM stockist_inventory
    GROUP BY ALL
)
SELECT snapshot_date, distributor_id, stockist_id, distributor_name, stockist_name, zone AS region,
       share AS on_time_percentage, (1 - share) * 100 AS penalty_amount, (share < 0.9) IS TRUE AS sla_breach_flag,
       CASE WHEN share < 0.9 THEN 'On-time delivery below SLA' ELSE '' END AS breach_reason,
       cover AS inventory_days_on_hand
FROM routes
LEFT JOIN counts USING (snapshot_date, stockist_id, distributor_id)
LEFT JOIN {{ latest_distributors }} USING (distributor_id)
