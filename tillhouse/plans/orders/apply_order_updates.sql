WITH accepted AS (
    SELECT event_id, order_id, order_doc AS d,
           order_doc.payment.method <> '' OR order_doc.payment.status IS NOT NULL AS pays
    FROM store_events
    WHERE event_type = 'order_update' AND coalesce(order_doc.total_amount, 0) >= 0
      AND coalesce(order_doc.payment_status, 'Paid') IN ('Paid', 'Pending', 'Refunded')
      AND coalesce(order_doc.payment.status, 'Pending') IN ('Completed', 'Pending', 'Refunded')
), changes AS (
    SELECT order_id, count(*) AS n,
           last(d.payment_status ORDER BY event_id) FILTER (d.payment_status IS NOT NULL) AS status,
           last(d.total_amount ORDER BY event_id) FILTER (d.total_amount IS NOT NULL) AS amount,
           last(d.order_date ORDER BY event_id) FILTER (d.order_date IS NOT NULL) AS placed,
           last(coalesce(nullif(d.payment.method, ''), 'Manual') ORDER BY event_id) FILTER (pays) AS method,
           last(coalesce(d.payment.status, replace(d.payment_status, 'Paid', 'Completed'), 'Pending')
                ORDER BY event_id) FILTER (pays) AS settled
    FROM accepted
    GROUP BY order_id
)
SELECT order_id, coalesce(status, o.order_level_payment_status) AS payment_status,
       coalesce(amount, o.total_amount)::DECIMAL(18, 2) AS total_amount,
       coalesce(placed, o.order_date) AS order_date, coalesce(method, o.payment_method) AS payment_method,
       coalesce(settled, o.transaction_payment_status) AS transaction_status, coalesce(n, 0) AS update_count
FROM {{ newest_order_rows }} o
LEFT JOIN changes USING (order_id)
