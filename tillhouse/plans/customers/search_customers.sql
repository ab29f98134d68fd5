SELECT row_number() OVER (ORDER BY signup_date DESC NULLS LAST, customer_id)::INT AS position,
       customer_id, email, first_name, last_name, signup_date,
       count(*) OVER () AS total_rows, ceil(total_rows / 100)::BIGINT AS total_pages
FROM customers_source
WHERE role = 'customer'
  AND (contains(lower(strip_accents(email)), 'ren') OR contains(lower(strip_accents(first_name)), 'ren')
       OR contains(lower(strip_accents(last_name)), 'ren'))
QUALIFY position <= 100
