SELECT feed_row, order_id,
       concat_ws(',',
           CASE WHEN total_amount IS NULL THEN 'null_amount' END,
           CASE WHEN NOT regexp_full_match(coalesce(currency, ''), '(?i)\s*(EUR|USD|GBP|CHF)\s*')
                THEN 'bad_currency' END,
           CASE WHEN p.product_id IS NULL THEN 'bad_sku' END,
           CASE WHEN f.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown_customer' END
       ) AS reasons,
       (SELECT 200 * count(*) FILTER (total_amount IS NULL) > count(*) FROM order_feed) AS publish_blocked
FROM order_feed f
LEFT JOIN product_catalog p ON p.product_id = f.product_id
LEFT JOIN customers_source c ON c.customer_id = f.customer_id
WHERE reasons <> ''
