SELECT 'products' AS grid, row_number() OVER (ORDER BY price DESC, product_id) AS position, product_id AS record_id,
       nullif(name, '') AS label, price::DECIMAL(18, 2) AS amount, created_at AS record_time
FROM product_catalog
WHERE price BETWEEN 5 AND 120
UNION ALL
SELECT 'customers', row_number() OVER (ORDER BY signup_date DESC NULLS LAST, customer_id), customer_id,
       nullif(email, ''), NULL, signup_date
FROM customers_source
WHERE role = 'customer'
UNION ALL
SELECT 'orders', row_number() OVER (ORDER BY total_amount DESC NULLS LAST, order_id), order_id,
       customer_email, total_amount, order_date
FROM {{ export_orders_csv }}
WHERE payment_status = 'Paid' AND transaction_status = 'Completed'
  AND order_date BETWEEN TIMESTAMPTZ '2025-02-01 00:00:00+00' AND TIMESTAMPTZ '2025-06-01 00:00:00+00'
