SELECT *
FROM reminder_preferences
WHERE customer_id IS NOT NULL AND product_id IS NULL
QUALIFY preference_id = max(preference_id) OVER (PARTITION BY customer_id)
