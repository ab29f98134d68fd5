WITH found AS (
    SELECT *
    FROM {{ orders_with_item_lists }}
    WHERE payment_status = 'Paid' AND payment_method = 'Credit Card'
      AND order_date BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-01 00:00:00+00'
      AND order_id IN (
          SELECT i.order_id
          FROM {{ newest_item_rows }} i
          JOIN product_catalog p USING (product_id)
          WHERE contains(lower(strip_accents(p.name)), 'creme')
      )
)
SELECT row_number() OVER (ORDER BY order_date DESC, order_id, payment_id)::INT AS position,
       order_id, payment_id, customer_id, order_date, total_amount,
       count(DISTINCT order_id) OVER () AS total_orders, ceil(total_orders / 100)::BIGINT AS total_pages
FROM found
QUALIFY position <= 100
