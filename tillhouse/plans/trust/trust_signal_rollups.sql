SELECT metric_date, coalesce(d.orders_count, 0) AS orders_count, coalesce(d.deliveries_count, 0) AS deliveries_count,
       coalesce(d.on_time_delivery_rate, 0) AS on_time_delivery_rate,
       avg(coalesce(d.on_time_delivery_rate, 0)) OVER short AS on_time_rate_rolling_7d,
       avg(coalesce(d.on_time_delivery_rate, 0)) OVER long AS on_time_rate_rolling_30d,
       d.on_time_delivery_rate < 0.95 AS on_time_below_threshold,
       coalesce(s.csr_badge_coverage, 0) AS csr_badge_coverage,
       avg(coalesce(s.csr_badge_coverage, 0)) OVER long AS csr_badge_coverage_rolling_30d,
       s.csr_badge_coverage < 0.75 AS csr_badge_below_threshold,
       coalesce(s.avg_resolution_minutes, 0) AS avg_resolution_minutes,
       avg(coalesce(s.avg_resolution_minutes, 0)) OVER long AS avg_resolution_minutes_rolling_30d,
       s.avg_resolution_minutes > 30 AS resolution_above_threshold,
       coalesce(s.resolution_success_rate, 0) AS resolution_success_rate,
       avg(coalesce(s.resolution_success_rate, 0)) OVER long AS resolution_success_rate_rolling_30d,
       d.on_time_delivery_rate IS NOT NULL AS delivery_data_available,
       s.csr_badge_coverage IS NOT NULL AS csr_data_available,
       s.avg_resolution_minutes IS NOT NULL AS support_data_available
FROM {{ daily_delivery_signals }} d
FULL JOIN {{ daily_support_signals }} s USING (metric_date)
WINDOW short AS (ORDER BY metric_date ROWS 6 PRECEDING), long AS (ORDER BY metric_date ROWS 29 PRECEDING)
