WITH valid AS (
    SELECT *, coalesce(order_doc.payment_status, 'Pending') AS status
    FROM store_events
    WHERE event_type = 'order_create' AND order_id IS NOT NULL AND customer_id >= 1
      AND order_doc.total_amount >= 0 AND len(order_doc.items) >= 1
      AND len(order_doc.items) = len(list_filter(order_doc.items, lambda i:
          i.product_id >= 1 AND i.product_name <> '' AND i.category <> '' AND i.price >= 0
          AND coalesce(i.quantity, 1) >= 1))
      AND status IN ('Paid', 'Pending', 'Refunded')
      AND coalesce(order_doc.payment.status, 'Pending') IN ('Completed', 'Pending', 'Refunded')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_id) = 1
), listed AS (
    SELECT order_id, unnest(order_doc.items) AS item, generate_subscripts(order_doc.items, 1) AS place
    FROM valid
), items AS (
    SELECT order_id, item.product_id, first(item.product_name ORDER BY place) AS product_name,
           first(item.category ORDER BY place) AS category, last(item.price ORDER BY place) AS price,
           last(coalesce(item.quantity, 1) ORDER BY place) AS quantity
    FROM listed
    GROUP BY ALL
)
SELECT v.order_id, i.product_id, v.customer_id, v.created_at AS order_date,
       order_doc.total_amount::DECIMAL(18, 2) AS total_amount, status AS payment_status,
       i.product_name, i.category, i.price::DECIMAL(18, 2) AS price, i.quantity,
       nullif(order_doc.payment.method, '') AS payment_method,
       CASE WHEN payment_method IS NOT NULL
            THEN coalesce(order_doc.payment.status, replace(status, 'Paid', 'Completed')) END AS transaction_status
FROM valid v
JOIN items i USING (order_id)
