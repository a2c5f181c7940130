SELECT coalesce(l.flow_type, 'All') AS flow_type,
       coalesce(sum(events_count) FILTER (late_share IS NOT NULL), 0)::BIGINT AS events,
       sum(late_share * events_count) / nullif(events, 0) AS sla_breach_share
FROM {{review_year_lanes}} l
GROUP BY ROLLUP (l.flow_type)
