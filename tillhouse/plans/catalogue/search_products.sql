SELECT row_number() OVER (ORDER BY total_sold DESC, product_id)::INT AS position,
       product_id, name, category, price, total_sold, average_rating,
       count(*) OVER () AS total_rows, ceil(total_rows / 25)::BIGINT AS total_pages
FROM {{ product_stats }}
WHERE price BETWEEN 5 AND 120 AND contains(lower(strip_accents(name)), 'creme')
QUALIFY position <= 25
