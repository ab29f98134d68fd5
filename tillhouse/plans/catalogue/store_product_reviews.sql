WITH ruled AS (
    SELECT event_id, product_id, customer_id, review, store_events.created_at,
           trim(concat(first_name, ' ', last_name), E' \t\n\f\r' || chr(11)) AS full_name,
           CASE WHEN customer_id IS NULL THEN 'anonymous'
                WHEN (review.rating BETWEEN 1 AND 5 AND length(review.comment) >= 4) IS NOT TRUE THEN 'invalid'
                WHEN product_catalog.product_id IS NULL THEN 'unknown_product'
                WHEN customers_source.customer_id IS NULL THEN 'unknown_customer'
                ELSE 'inserted' END AS outcome
    FROM store_events
    LEFT JOIN product_catalog USING (product_id)
    LEFT JOIN customers_source USING (customer_id)
    WHERE event_type = 'review_create'
)
SELECT event_id, product_id, customer_id, outcome, review.rating, review.comment, created_at,
       coalesce(nullif(full_name, ''), 'Customer') AS customer_name
FROM ruled WHERE outcome = 'inserted'
UNION ALL BY NAME
SELECT event_id, product_id, customer_id, outcome FROM ruled WHERE outcome <> 'inserted'
