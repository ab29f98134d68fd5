SELECT bit_count(grouping(order_day, channel, region))::INT AS rollup_level, order_day, channel, region,
       count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
FROM (SELECT *, order_date::DATE AS order_day FROM {{ newest_order_rows }})
LEFT JOIN customers_source USING (customer_id)
GROUP BY ROLLUP (order_day, channel, region)
