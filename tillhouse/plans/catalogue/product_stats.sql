WITH sold AS (
    SELECT product_id, sum(coalesce(quantity, 1)) AS units FROM {{ newest_item_rows }} GROUP BY ALL
), rated AS (
    SELECT product_id, count(*) AS n, avg(review.rating) AS mean
    FROM store_events
    WHERE event_type = 'review_create' AND review.rating BETWEEN 1 AND 5
    GROUP BY ALL
)
SELECT product_id, name, category, price::DECIMAL(18, 2) AS price, coalesce(units, 0)::BIGINT AS total_sold,
       coalesce(n, 0) AS review_count, coalesce(mean, 0) AS average_rating,
       csr.carbon_footprint_kg::DECIMAL(18, 2) AS carbon_footprint_kg,
       coalesce(nullif(csr.data_completeness, ''), 'missing') AS data_completeness,
       coalesce(try(json_array_length(csr.supplier_certifications)), 0)::INT AS certification_count
FROM product_catalog
LEFT JOIN sold USING (product_id)
LEFT JOIN rated USING (product_id)
