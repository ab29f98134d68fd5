SELECT row_number() OVER (ORDER BY updated_at DESC, customer_id, product_id) AS position,
       customer_id, product_id, preference_id, reminder_frequency, last_modified_by, updated_at
FROM {{ upsert_reminder_configurations }}
WHERE preferred_channel = 'sms'
