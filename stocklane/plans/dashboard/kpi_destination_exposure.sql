SELECT *, late_events / nullif(sum(late_events) OVER (), 0) AS late_event_share,
       rank() OVER (ORDER BY round(late_events, 6) DESC)::INTEGER AS exposure_rank
FROM (
    SELECT to_store_id, sum(events_count)::BIGINT AS events, sum(units_moved_total) AS units_moved,
           coalesce(sum(late_share * events_count), 0) AS late_events
    FROM {{review_year_lanes}}
    GROUP BY to_store_id
)
