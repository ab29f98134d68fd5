WITH counts AS (
    SELECT area_id, snapshot_ts,
           try_cast(regexp_extract(erp_quantity, '^\s*([+-]?\d*\.?\d*)\s*$', 1) AS DECIMAL(18, 2)) AS book,
           try_cast(regexp_extract(warehouse_quantity, '^\s*([+-]?\d*\.?\d*)\s*$', 1) AS DECIMAL(18, 2)) AS counted
    FROM stockist_inventory
    WHERE area_id IS NOT NULL
), areas AS (
    SELECT area_id, coalesce(sum(book), 0)::DECIMAL(18, 2) AS erp_quantity,
           coalesce(sum(counted), 0)::DECIMAL(18, 2) AS warehouse_quantity,
           coalesce(max(snapshot_ts), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS last_snapshot,
           TIMESTAMPTZ '2025-07-01 00:00:00+00' AS generated_at
    FROM counts
    GROUP BY area_id
)
SELECT area_id, erp_quantity, warehouse_quantity,
       CASE WHEN erp_quantity > 0 THEN greatest(warehouse_quantity, 0)::DOUBLE / erp_quantity ELSE 0 END
           AS availability_rate,
       (warehouse_quantity - erp_quantity)::DECIMAL(18, 2) AS discrepancy,
       warehouse_quantity < 0 AS is_negative_stock,
       last_snapshot < generated_at - INTERVAL 180 MINUTE AS is_stale_snapshot,
       abs(discrepancy) >= 10 AS is_significant_mismatch,
       CASE WHEN is_negative_stock OR is_stale_snapshot THEN 'critical' ELSE 'warning' END AS severity,
       concat_ws(', ', CASE WHEN is_negative_stock THEN 'negative_stock' END,
                 CASE WHEN is_stale_snapshot THEN 'stale_snapshot' END,
                 CASE WHEN is_significant_mismatch THEN 'erp_vs_warehouse_mismatch' END) AS alert_reason,
       last_snapshot, generated_at
FROM areas
WHERE alert_reason <> ''
