SELECT row_number() OVER (ORDER BY snapshot_date DESC, distributor_id, stockist_id NULLS LAST)::INT AS position,
       snapshot_date, distributor_id, stockist_id, region, on_time_percentage, inventory_days_on_hand,
       count(*) OVER () AS total_rows, ceil(total_rows / 200)::BIGINT AS total_pages
FROM {{ logistics_sla }}
WHERE sla_breach_flag AND region LIKE '%th'
QUALIFY position <= 200
