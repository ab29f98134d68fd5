SELECT customer_id, segment, discount_tier, total_spent_30d, purchase_frequency_30d, top_category,
       coalesce(reminder_channel, 'email') AS reminder_channel,
       coalesce(reminder_schedule, 'adaptive reminders') AS reminder_schedule,
       primary_add_on_product_id, primary_add_on_name, affinity_score, affinity_category,
       coalesce(add_on_ids, '') AS add_on_ids, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at
FROM {{ customer_segments }} s
LEFT JOIN {{ reminder_schedules }} r USING (customer_id)
LEFT JOIN {{ primary_add_ons }} a USING (customer_id)
