WITH sides AS (
    SELECT *, updated_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS is_save
    FROM reminder_preferences
    WHERE customer_id IS NOT NULL AND product_id IS NULL
    QUALIFY preference_id = max(preference_id) OVER (PARTITION BY customer_id, is_save)
)
SELECT s.customer_id, CASE WHEN t.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       CASE WHEN s.reminder_frequency IN ('daily', 'monthly', 'quarterly') THEN s.reminder_frequency ELSE 'weekly' END
           AS frequency,
       CASE WHEN s.preferred_channel IN ('sms', 'push') THEN s.preferred_channel ELSE 'email' END AS channel,
       CASE WHEN try(json_type(s.bundle_preferences)) = 'ARRAY' THEN s.bundle_preferences ELSE '[]' END
           AS bundle_preferences,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_hours(24 * CASE frequency
           WHEN 'daily' THEN 1 WHEN 'weekly' THEN 7 WHEN 'monthly' THEN 30 ELSE 90 END) AS next_scheduled,
       t.last_notified
FROM sides s
LEFT JOIN sides t ON t.customer_id = s.customer_id AND NOT t.is_save
WHERE s.is_save
UNION ALL
SELECT customer_id, 'kept', reminder_frequency, preferred_channel, bundle_preferences, next_scheduled, last_notified
FROM sides
WHERE customer_id NOT IN (SELECT customer_id FROM sides WHERE is_save)
