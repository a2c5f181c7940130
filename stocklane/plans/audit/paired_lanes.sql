-- Each mart row beside its rebuild, both as maps from metric to value; null where a side has no row.
SELECT m.figures AS mart, r.figures AS rebuilt
FROM (
    SELECT [yearmonth, from_store_id, to_store_id, flow_type] AS grain,
           MAP {'events_count': events_count, 'units_moved_total': units_moved_total,
                'damage_loss_total': damage_loss_total, 'transit_days_avg': transit_days_avg,
                'late_share': late_share} AS figures
    FROM {{mart_dc_flows}}
) m
FULL JOIN {{rebuilt_lanes}} r ON m.grain IS NOT DISTINCT FROM r.grain
