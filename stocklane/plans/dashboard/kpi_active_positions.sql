SELECT yearmonth, count(*) AS positions,
       count(*) FILTER (stock_begin > 0 OR stock_end > 0 OR units_sold > 0 OR units_replenished > 0)
           AS active_positions,
       active_positions / positions AS active_share
FROM {{mart_inventory_monthly}}
WHERE year = 2025
GROUP BY yearmonth
