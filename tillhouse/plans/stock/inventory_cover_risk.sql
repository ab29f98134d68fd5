WITH products AS (
    SELECT product_id,
           (SELECT coalesce(sum(on_hand_qty), 0) FROM {{ dim_stockist_inventory }}
            WHERE is_latest_snapshot AND on_hand_qty > 0 AND sku_id = p.product_id)::DECIMAL(18, 2) AS on_hand,
           (SELECT coalesce(sum(coalesce(quantity, 1)), 0) FROM {{ newest_item_rows }} i
            WHERE i.product_id = p.product_id AND order_date >= TIMESTAMPTZ '2025-06-03 00:00:00+00'
              AND order_date < TIMESTAMPTZ '2025-07-01 00:00:00+00')::BIGINT AS recent_units
    FROM product_catalog p
)
SELECT *, CASE WHEN recent_units > 0 THEN (on_hand * 28)::DOUBLE / recent_units END AS days_of_cover,
       (days_of_cover < 7) IS TRUE AS at_risk
FROM products
