SELECT interaction_id, order_id, s.csr_id, interaction_ts, resolution_minutes, badge_type,
       (b.csr_id IS NOT NULL)::INT AS badge_active_flag,
       CASE WHEN lower(resolution_status) = 'resolved' THEN 1 ELSE 0 END AS resolved_flag
FROM support_interactions s
LEFT JOIN csr_badges b
  ON b.csr_id = s.csr_id AND awarded_at <= interaction_ts
 AND interaction_ts < coalesce(expires_at, TIMESTAMPTZ '2999-12-31 00:00:00+00')
