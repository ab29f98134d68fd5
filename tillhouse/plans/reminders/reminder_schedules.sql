SELECT customer_id, preferred_channel AS reminder_channel, timezone,
       CASE WHEN frequency_per_month IS NULL THEN 'adaptive reminders'
            ELSE trunc(frequency_per_month)::INT || 'x per month' END
           || ' in the ' || coalesce(nullif(reminder_window, ''), 'anytime') AS reminder_schedule
FROM {{ last_general_settings }}
