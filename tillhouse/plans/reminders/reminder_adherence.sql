WITH settings AS {{ last_general_settings }}
SELECT customer_id, reminder_frequency AS frequency, preferred_channel AS channel, next_scheduled, last_notified,
       CASE WHEN next_scheduled IS NULL OR last_notified IS NULL THEN 'pending'
            WHEN (epoch_us(next_scheduled) - epoch_us(last_notified)) // 86400000000 >= CASE reminder_frequency
                WHEN 'daily' THEN 1 WHEN 'monthly' THEN 30 WHEN 'quarterly' THEN 90 ELSE 7 END THEN 'overdue'
            ELSE 'on-track' END AS adherence_status
FROM settings
SEMI JOIN customers_source USING (customer_id)
UNION ALL
SELECT customer_id, 'weekly', 'email', TIMESTAMPTZ '2025-07-08 00:00:00+00', NULL, 'pending'
FROM customers_source
ANTI JOIN settings USING (customer_id)
