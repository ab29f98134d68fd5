SELECT row_number() OVER (ORDER BY score_date DESC, customer_id, row_position)::INT AS position,
       customer_id, score_date, csr_badge, composite_trust_score, breach_flag,
       count(*) OVER () AS total_rows, ceil(total_rows / 25)::BIGINT AS total_pages
FROM {{ customer_trust_scores }}
WHERE score_date BETWEEN DATE '2025-02-01' AND DATE '2025-05-31' AND composite_trust_score BETWEEN 0.31 AND 0.93
QUALIFY position BETWEEN 26 AND 50
