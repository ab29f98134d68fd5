SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY e.created_at DESC, event_id DESC)::INT AS position,
       event_id, e.created_at, review.rating, review.comment,
       coalesce(nullif(regexp_replace(concat(first_name, ' ', last_name), '^\s+|\s+$', '', 'g'), ''), 'Customer')
           AS customer_name
FROM store_events e
SEMI JOIN product_catalog USING (product_id)
LEFT JOIN customers_source USING (customer_id)
WHERE event_type = 'review_create' AND review.rating BETWEEN 1 AND 5
QUALIFY position <= 10
