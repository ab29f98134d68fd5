WITH raised (product_id, rule, message) AS (
    SELECT product_id, 1, 'Carbon footprint data pending supplier confirmation'
    FROM product_catalog WHERE csr.carbon_footprint_kg IS NULL
    UNION ALL
    SELECT product_id, 2, 'Supplier certifications not yet documented'
    FROM product_catalog WHERE coalesce(try(json_array_length(csr.supplier_certifications)), 0) = 0
    UNION ALL
    SELECT product_id, 3, 'CSR data marked as missing; please verify before promoting'
    FROM product_catalog WHERE csr.data_completeness = 'missing'
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY rule)::INT AS position, message
FROM raised
