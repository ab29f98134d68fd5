SELECT event_id, customer_id, upper(regexp_replace(coupon.code, '^\s+|\s+$', '', 'g')) AS code,
       coalesce(coupon.subtotal, 0)::DECIMAL(18, 2) AS subtotal,
       CASE WHEN code = 'HELLO10' THEN 'valid'
            WHEN code = 'POST15' THEN if(subtotal < 75, 'below_minimum', 'valid')
            WHEN code = 'CROWN25'
                 AND created_at BETWEEN TIMESTAMPTZ '2025-03-01 00:00:00+00' AND TIMESTAMPTZ '2025-07-01 00:00:00+00'
                THEN if(subtotal < 200, 'below_minimum', 'valid')
            ELSE 'not_active' END AS outcome,
       CASE WHEN outcome = 'valid' THEN code || ' is applied to your order' END AS message
FROM store_events
WHERE event_type = 'coupon_check'
