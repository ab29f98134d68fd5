SELECT row_number() OVER (ORDER BY signup_date DESC NULLS LAST, customer_id)::INT AS position,
       customer_id, email, first_name, last_name, role, region, signup_date, updated_at,
       count(*) OVER () AS total_rows, ceil(total_rows / 10)::BIGINT AS total_pages
FROM customers_source
QUALIFY position <= 10
