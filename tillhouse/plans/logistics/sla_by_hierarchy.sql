SELECT distributor_id, version_number, delivery_zone, delivery_day, root_distributor_id, hierarchy_path,
       total_deliveries, sla_adherence_rate, delay_penalty_amount
FROM {{ dim_distributor_history }} h
JOIN {{ delivery_service_metrics }} m USING (distributor_id)
WHERE current_flag
