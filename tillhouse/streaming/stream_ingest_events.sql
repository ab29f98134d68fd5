SELECT event_id, created_at, customer_id, regexp_replace(event_type, '^\s+|\s+$', '', 'g') AS event_type,
       coalesce(nullif(source, ''), 'frontend') AS source, if(kind = 'NULL', '{}', payload) AS payload
FROM (SELECT *, try(json_type(coalesce(payload, 'null'))) AS kind FROM store_events)
WHERE regexp_matches(event_type, '\S') AND kind IN ('NULL', 'OBJECT')
