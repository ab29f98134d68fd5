SELECT part, count(*) AS area_count, string_agg(area_id, ', ' ORDER BY area_id) AS area_ids
FROM (
    SELECT area_id, ceil(row_number() OVER (ORDER BY area_id) / 100000)::BIGINT AS part
    FROM {{ stock_alerts }}
    WHERE severity = 'critical'
)
GROUP BY part
