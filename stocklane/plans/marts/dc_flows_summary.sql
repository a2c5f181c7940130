SELECT flow_type, sum(events_count)::BIGINT AS events, sum(units_moved_total) AS units_moved,
       avg(late_share) AS late_share_avg, sum(damage_loss_total) AS damage_loss_total,
       avg(transit_days_avg) AS transit_days_avg
FROM {{mart_dc_flows}}
GROUP BY flow_type
