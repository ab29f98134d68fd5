SELECT row_number() OVER (ORDER BY unlinked_order_pct DESC NULLS FIRST, category NULLS LAST)::INT AS position,
       category, orders, unlinked_order_pct, delay_penalty_amount
FROM {{ category_kpis }}
QUALIFY position <= 10
