SELECT metric_date, on_time_delivery_rate, csr_badge_coverage, avg_resolution_minutes, overall_trust_score,
       trust_score_rolling_30d, trust_health_status, breach_flag
FROM {{ daily_trust_scores }} t
JOIN {{ trust_signal_rollups }} r USING (metric_date)
ORDER BY metric_date DESC
LIMIT 30
