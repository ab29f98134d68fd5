SELECT row_number() OVER (ORDER BY segment, affinity_score DESC NULLS LAST, total_spent_30d DESC, customer_id)::INT
           AS position, *
FROM {{ recommended_customers }}
QUALIFY position <= 500
