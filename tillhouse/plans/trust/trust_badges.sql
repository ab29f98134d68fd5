SELECT metric_date, overall_trust_score, trust_score_rolling_30d, breach_flag,
       CASE WHEN overall_trust_score < 80 OR breach_flag THEN 'Watchlist'
            WHEN trust_score_rolling_30d >= 95 THEN 'Platinum'
            WHEN overall_trust_score >= 90 THEN 'Gold'
            ELSE 'Silver' END AS trust_badge,
       resolution_success_rate < 0.9 AS success_below_threshold
FROM {{ daily_trust_scores }} t
LEFT JOIN {{ daily_support_signals }} s USING (metric_date)
