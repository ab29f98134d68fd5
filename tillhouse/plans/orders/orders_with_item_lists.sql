-- The order documents without their JSON, whose spacing and number format SQL cannot fix.
WITH items AS (
    SELECT order_id, count(*) AS n,
           string_agg(product_id || ':' || coalesce(quantity, 1), ',' ORDER BY product_id) AS listed
    FROM {{ newest_item_rows }}
    GROUP BY order_id
)
SELECT o.order_id, p.payment_id, o.customer_id, c.email, o.order_date,
       o.total_amount::DECIMAL(18, 2) AS total_amount, o.order_level_payment_status AS payment_status,
       p.payment_method, p.transaction_payment_status AS transaction_status,
       coalesce(i.n, 0)::INT AS item_count, coalesce(i.listed, '') AS item_list
FROM {{ newest_order_rows }} o
JOIN customers_source c ON c.customer_id = o.customer_id
LEFT JOIN {{ newest_payment_rows }} p ON p.order_id = o.order_id
LEFT JOIN items i ON i.order_id = o.order_id
