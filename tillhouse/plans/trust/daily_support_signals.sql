SELECT interaction_ts::DATE AS metric_date, avg(badge_active_flag) AS csr_badge_coverage,
       avg(resolution_minutes) AS avg_resolution_minutes, avg(resolved_flag) AS resolution_success_rate
FROM {{ support_with_badge }}
WHERE interaction_ts IS NOT NULL
GROUP BY ALL
