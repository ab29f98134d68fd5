WITH days AS (
    SELECT l.customer_id, actual_delivery_ts::DATE AS score_date,
           avg(CASE WHEN regexp_matches(delivery_status, '(?is)on.time') THEN 1 ELSE 0 END) AS delivery_score
    FROM delivery_feed d
    JOIN order_feed l USING (order_id)
    WHERE actual_delivery_ts IS NOT NULL
    GROUP BY ALL
)
SELECT days.*, coalesce(1 - mean / nullif(max(mean) OVER (), 0), 0.5) AS support_score,
       delivery_score < 0.9 AS breach_flag,
       CASE WHEN breach_flag THEN 'Delivery SLA breached' ELSE '' END AS breach_reason,
       CASE WHEN breach_flag THEN 'Offer expedited shipping credit' ELSE 'Maintain regular cadence' END
           AS goodwill_actions
FROM days
LEFT JOIN (SELECT customer_id, avg(resolution_minutes) AS mean FROM support_interactions GROUP BY ALL)
    USING (customer_id)
