WITH filled (table_name, row_count, counts) AS (
    SELECT 'order_feed', count(*), MAP {
        'order_id': count(order_id), 'customer_id': count(customer_id), 'product_id': count(product_id),
        'category': count(category), 'payment_id': count(payment_id)} FROM order_feed
    UNION ALL SELECT 'customers_source', count(*), MAP {'customer_id': count(customer_id)} FROM customers_source
    UNION ALL SELECT 'delivery_feed', count(*), MAP {
        'delivery_id': count(delivery_id), 'order_id': count(order_id),
        'promised_delivery_ts': count(promised_delivery_ts), 'actual_delivery_ts': count(actual_delivery_ts)}
        FROM delivery_feed
    UNION ALL SELECT 'support_interactions', count(*), MAP {
        'interaction_id': count(interaction_id), 'customer_id': count(customer_id), 'csr_id': count(csr_id)}
        FROM support_interactions
    UNION ALL SELECT 'csr_badges', count(*), MAP {
        'csr_id': count(csr_id), 'badge_type': count(badge_type), 'awarded_at': count(awarded_at)} FROM csr_badges
    UNION ALL SELECT 'distributor_master', count(*), MAP {
        'distributor_id': count(distributor_id), 'effective_from': count(effective_from)} FROM distributor_master
    UNION ALL SELECT 'stockist_inventory', count(*), MAP {
        'stockist_id': count(stockist_id), 'sku_id': count(sku_id), 'inventory_date': count(inventory_date)}
        FROM stockist_inventory
)
SELECT table_name, rule.key AS column_name, row_count, row_count - rule.value AS null_count, null_count = 0 AS passed
FROM (SELECT *, unnest(map_entries(counts)) AS rule FROM filled)
