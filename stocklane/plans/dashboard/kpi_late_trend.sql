WITH months AS (
    SELECT yearmonth, coalesce(sum(events_count) FILTER (l.late_share IS NOT NULL), 0)::BIGINT AS events,
           sum(l.late_share * events_count) / nullif(events, 0) AS late_share,
           TRY_CAST(yearmonth[:4] AS INTEGER) * 12 + TRY_CAST(yearmonth[5:] AS INTEGER) AS month
    FROM {{mart_dc_flows}} l
    WHERE regexp_full_match(yearmonth, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY yearmonth
)
SELECT m.* EXCLUDE (month), round(m.late_share - previous.late_share, 12) AS late_share_change
FROM months m LEFT JOIN months previous ON previous.month = m.month - 1
