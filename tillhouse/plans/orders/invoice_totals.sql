WITH sums AS (
    SELECT o.order_id, o.total_amount, count(i.order_id)::INT AS item_count,
           sum(coalesce(i.price, 0) * coalesce(nullif(i.quantity, 0), 1))::DECIMAL(18, 2) AS subtotal
    FROM {{ newest_order_rows }} o
    LEFT JOIN {{ newest_item_rows }} i ON i.order_id = o.order_id
    GROUP BY o.order_id, o.total_amount
)
SELECT order_id, item_count, subtotal, round(subtotal * 0.08, 2)::DECIMAL(18, 2) AS tax,
       (CASE WHEN total_amount <> 0 THEN total_amount ELSE subtotal + tax END)::DECIMAL(18, 2) AS total
FROM sums
