SELECT row_number() OVER (ORDER BY order_date DESC NULLS LAST, order_id)::INT AS position, * EXCLUDE (feed_row),
       count(*) OVER () AS total_rows, ceil(total_rows / 25)::BIGINT AS total_pages
FROM {{ latest_orders }}
QUALIFY position <= 25
