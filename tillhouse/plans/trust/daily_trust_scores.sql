WITH scored AS (
    SELECT *, round_even(100 * (
               0.5 * least(greatest(on_time_delivery_rate, 0), 1)
               + 0.3 * least(greatest(csr_badge_coverage, 0), 1)
               + 0.2 * least(greatest(1 - avg_resolution_minutes / 30, 0), 1)
           ) * 100, 0) AS hundredths
    FROM {{ trust_signal_rollups }}
)
SELECT metric_date, orders_count, deliveries_count, hundredths / 100 AS overall_trust_score,
       round_even(avg(hundredths) OVER (ORDER BY metric_date ROWS 29 PRECEDING), 0) / 100 AS trust_score_rolling_30d,
       CASE WHEN hundredths >= 9000 THEN 'healthy' WHEN hundredths >= 7500 THEN 'monitor' ELSE 'critical' END
           AS trust_health_status,
       (on_time_below_threshold OR csr_badge_below_threshold OR resolution_above_threshold) IS TRUE AS breach_flag,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS last_refreshed_at
FROM scored
