SELECT feed_row, snapshot_id, stockist_id, nullif(distributor_id, '') AS distributor_id, inventory_date, sku_id,
       sku_name, on_hand_qty::DECIMAL(18, 2) AS on_hand_qty, on_order_qty::DECIMAL(18, 2) AS on_order_qty,
       row_number() OVER (
           PARTITION BY stockist_id, sku_id
           ORDER BY inventory_date DESC NULLS FIRST, snapshot_id DESC NULLS LAST, feed_row DESC
       ) = 1 AS is_latest_snapshot
FROM stockist_inventory
