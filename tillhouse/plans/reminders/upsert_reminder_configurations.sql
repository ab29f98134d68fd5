SELECT customer_id, product_id, min(r.preference_id) OVER pair AS preference_id, preferred_channel, reminder_frequency,
       nullif(quiet_hours_start, '') AS quiet_hours_start, nullif(quiet_hours_end, '') AS quiet_hours_end,
       coalesce(nullif(last_modified_by, ''), 'system') AS last_modified_by, updated_at
FROM reminder_preferences r
WHERE product_id IS NOT NULL AND customer_id IS NOT NULL
  AND preferred_channel IS NOT NULL AND reminder_frequency IS NOT NULL
WINDOW pair AS (PARTITION BY customer_id, product_id)
QUALIFY r.preference_id = max(r.preference_id) OVER pair
