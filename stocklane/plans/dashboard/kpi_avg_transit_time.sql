SELECT coalesce(l.flow_type, 'All') AS flow_type,
       coalesce(sum(events_count) FILTER (transit_days_avg IS NOT NULL), 0)::BIGINT AS events,
       sum(transit_days_avg * events_count) / nullif(events, 0) AS avg_transit_days
FROM {{review_year_lanes}} l
GROUP BY ROLLUP (l.flow_type)
