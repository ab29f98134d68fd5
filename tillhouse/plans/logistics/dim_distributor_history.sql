WITH versions AS (
    SELECT *, row_number() OVER in_order AS number, lead(effective_from) OVER in_order AS next_start
    FROM distributor_master
    WINDOW in_order AS (PARTITION BY distributor_id ORDER BY effective_from NULLS LAST, feed_row)
)
SELECT feed_row, v.distributor_id, number::INT AS version_number, distributor_name,
       nullif(v.parent_distributor_id, '') AS parent_distributor_id, zone, address_line1, city,
       effective_from AS valid_from,
       coalesce(strftime(coalesce(effective_to::TIMESTAMP, next_start - INTERVAL 1 SECOND), '%Y-%m-%d %H:%M:%S'),
                '9999-12-31 23:59:59') AS valid_to,
       is_current IS TRUE OR (effective_to IS NULL AND next_start IS NULL) AS current_flag,
       root_distributor_id, hierarchy_path, hierarchy_depth
FROM versions v
LEFT JOIN {{ distributor_hierarchy }} h USING (distributor_id)
