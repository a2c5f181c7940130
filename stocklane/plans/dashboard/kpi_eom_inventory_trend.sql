WITH months AS (
    SELECT yearmonth, count(*) AS positions, coalesce(sum(stock_end), 0) AS stock_end_total,
           TRY_CAST(yearmonth[:4] AS INTEGER) * 12 + TRY_CAST(yearmonth[5:] AS INTEGER) AS month
    FROM {{mart_inventory_monthly}}
    WHERE regexp_full_match(yearmonth, '[0-9]{4}(0[1-9]|1[0-2])')
    GROUP BY yearmonth
)
SELECT m.* EXCLUDE (month), m.stock_end_total - previous.stock_end_total AS stock_change
FROM months m LEFT JOIN months previous ON previous.month = m.month - 1
