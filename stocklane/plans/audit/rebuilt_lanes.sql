SELECT [yearmonth, from_store_id, to_store_id, flow_type] AS grain,
       MAP {'events_count': count(event_id), 'units_moved_total': coalesce(sum(units_moved), 0),
            'damage_loss_total': coalesce(sum(units_damaged), 0), 'transit_days_avg': avg(transit_days_actual),
            'late_share': avg(coalesce(is_late, 0))} AS figures
FROM {{classified_shipments}} LEFT JOIN {{calendar}} ON date_id = date_id_event
GROUP BY yearmonth, from_store_id, to_store_id, flow_type
