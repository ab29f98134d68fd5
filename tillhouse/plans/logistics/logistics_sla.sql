WITH routes AS (
    SELECT actual_delivery_ts::DATE AS snapshot_date, nullif(distributor_id, '') AS distributor_id, stockist_id,
           avg(CASE WHEN regexp_matches(delivery_status, '(?is)on.time') THEN 1 ELSE 0 END) AS share
    FROM delivery_feed
    WHERE actual_delivery_ts IS NOT NULL
    GROUP BY 1, 2, 3
), stockists AS (
    SELECT stockist_id, distributor_id, max(stockist_name) AS stockist_name, max(inventory_days_on_hand) AS cover
    FROM stockist_inventory
    GROUP BY ALL
)
SELECT snapshot_date, distributor_id, stockist_id, distributor_name, stockist_name, zone AS region,
       share AS on_time_percentage, (1 - share) * 100 AS penalty_amount, share < 0.9 AS sla_breach_flag,
       CASE WHEN share < 0.9 THEN 'On-time delivery below SLA' ELSE '' END AS breach_reason,
       cover AS inventory_days_on_hand
FROM routes
LEFT JOIN stockists USING (stockist_id, distributor_id)
LEFT JOIN {{ latest_distributors }} USING (distributor_id)
