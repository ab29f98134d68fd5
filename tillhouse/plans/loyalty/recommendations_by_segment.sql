SELECT segment,
       row_number() OVER (
           PARTITION BY segment ORDER BY affinity_score DESC NULLS LAST, total_spent_30d DESC, customer_id
       )::INT AS position,
       customer_id, discount_tier, reminder_channel, reminder_schedule, affinity_score, total_spent_30d, add_on_ids
FROM {{ recommended_customers }}
QUALIFY position <= 200
