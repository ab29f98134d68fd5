-- The best add-ons without their JSON, whose spacing and number format SQL cannot fix.
WITH ranked AS (
    SELECT *, CASE WHEN NOT isnan(affinity_score) THEN affinity_score END AS score,
           row_number() OVER (PARTITION BY customer_id ORDER BY score DESC NULLS LAST, feed_row) AS place
    FROM loyalty_affinity
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, any_value(product_id ORDER BY place) AS primary_add_on_product_id,
       any_value(add_on_name ORDER BY place) AS primary_add_on_name, any_value(score ORDER BY place) AS affinity_score,
       any_value(primary_category ORDER BY place) AS affinity_category,
       coalesce(string_agg(product_id, ',' ORDER BY place) FILTER (place <= 3), '') AS add_on_ids
FROM ranked
GROUP BY customer_id
