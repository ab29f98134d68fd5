SELECT category, row_number() OVER (PARTITION BY category ORDER BY product_id)::INT AS position,
       replace(lower(category), ' ', '-') AS bundle_key, count(*) OVER (PARTITION BY category) AS product_count,
       product_id, name, price::DECIMAL(18, 2) AS price, image_url
FROM product_catalog
QUALIFY position <= 4
