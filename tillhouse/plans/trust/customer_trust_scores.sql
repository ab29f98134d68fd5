WITH days AS (
    SELECT customer_id, actual_delivery_ts::DATE AS score_date,
           avg(CASE WHEN actual_delivery_ts <= promised_delivery_ts THEN 1 ELSE 0 END) AS delivery_score
    FROM delivery_feed
    WHERE customer_id IS NOT NULL AND actual_delivery_ts IS NOT NULL
    GROUP BY ALL
), waits AS (
    SELECT customer_id, avg(resolution_minutes) AS mean, max(mean) OVER () AS slowest
    FROM support_interactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), badged AS (
    SELECT days.*, badge_type, coalesce(1 - mean / coalesce(nullif(slowest, 0), 1), 0.5) AS support_score,
           (delivery_score + support_score) / 2 AS blend,
           row_number() OVER (PARTITION BY customer_id ORDER BY score_date, badge_type NULLS LAST)::INT AS row_position
    FROM days
    LEFT JOIN waits USING (customer_id)
    LEFT JOIN csr_badges USING (customer_id)
)
SELECT customer_id, row_position, score_date, delivery_score, support_score, badge_type AS csr_badge,
       avg(blend) OVER (PARTITION BY customer_id ORDER BY row_position ROWS 13 PRECEDING) AS composite_trust_score,
       blend < 0.4 AS breach_flag,
       CASE WHEN breach_flag THEN 'Low composite trust score' ELSE '' END AS breach_reason,
       CASE WHEN breach_flag THEN 'Offer goodwill voucher' ELSE 'Maintain standard follow-up' END AS goodwill_actions
FROM badged
