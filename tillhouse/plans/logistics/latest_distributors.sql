SELECT *
FROM distributor_master
WHERE distributor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY distributor_id ORDER BY effective_from DESC NULLS FIRST, feed_row DESC) = 1
