SELECT order_id, nullif(email, '') AS customer_email, total_amount, nullif(payment_status, '') AS payment_status,
       nullif(transaction_status, '') AS transaction_status, order_date
FROM {{ orders_with_item_lists }}
