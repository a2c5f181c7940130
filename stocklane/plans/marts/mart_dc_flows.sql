SELECT stored_month AS yearmonth, from_store_id, to_store_id, flow_type,
       count(event_id) AS events_count,
       coalesce(sum(units_moved), 0) AS units_moved_total,
       avg(is_late) AS late_share,
       coalesce(sum(units_planned), 0) AS units_planned_total,
       coalesce(sum(units_damaged), 0) AS damage_loss_total,
       avg(transit_days_actual) AS transit_days_avg
FROM {{classified_shipments}} LEFT JOIN {{calendar}} ON date_id = date_id_event
GROUP BY stored_month, from_store_id, to_store_id, flow_type
