WITH bad (column_name, bad_value, feed_row) AS (
    SELECT 'order_level_payment_status', order_level_payment_status, feed_row
    FROM order_feed WHERE order_level_payment_status NOT IN ('Paid', 'Pending', 'Refunded')
    UNION ALL
    SELECT 'transaction_payment_status', transaction_payment_status, feed_row
    FROM order_feed WHERE transaction_payment_status NOT IN ('Completed', 'Pending', 'Refunded')
    UNION ALL
    SELECT 'payment_method', payment_method, feed_row
    FROM order_feed WHERE payment_method NOT IN ('Credit Card', 'Wallet', 'Bank Transfer')
)
SELECT column_name, bad_value, count(*) AS row_count, min(feed_row) AS first_feed_row FROM bad GROUP BY ALL
