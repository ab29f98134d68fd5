SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, product_id)::INT AS position,
       product_id, name, category, price::DECIMAL(18, 2) AS price, created_at, updated_at,
       count(*) OVER () AS total_rows, ceil(total_rows / 10)::BIGINT AS total_pages
FROM product_catalog
QUALIFY position <= 10
