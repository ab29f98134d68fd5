WITH whole_feed AS (
    SELECT * FROM order_feed
), order_feed AS (
    SELECT *
    FROM whole_feed
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount >= 0
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY updated_at DESC NULLS LAST, feed_row DESC) = 1
)
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_feed
UNION ALL SELECT 'order_rejects', count(*) FROM whole_feed ANTI JOIN order_feed USING (feed_row)
UNION ALL SELECT 'split_products', count(*) FROM {{ split_products }}
UNION ALL SELECT 'split_payments', count(*) FROM {{ split_payments }}
UNION ALL SELECT 'fact_order_items', count(*) FROM {{ fact_order_items }}
UNION ALL SELECT 'category_kpis', count(*) FROM {{ category_kpis }}
UNION ALL SELECT 'delivery_service_metrics', count(*) FROM {{ delivery_service_metrics }}
UNION ALL SELECT 'dim_distributor_history', count(*) FROM {{ dim_distributor_history }}
UNION ALL SELECT 'dim_stockist_inventory', count(*) FROM {{ dim_stockist_inventory }}
UNION ALL SELECT 'logistics_sla', count(*) FROM {{ logistics_sla }}
UNION ALL SELECT 'trust_signal_rollups', count(*) FROM {{ trust_signal_rollups }}
UNION ALL SELECT 'daily_trust_scores', count(*) FROM {{ daily_trust_scores }}
UNION ALL SELECT 'customer_delivery_trust', count(*) FROM {{ customer_delivery_trust }}
UNION ALL SELECT 'baseline_recommendations', count(*) FROM {{ baseline_recommendations }}
UNION ALL SELECT 'stock_alerts', count(*) FROM {{ stock_alerts }}
