-- The active positions of the review year with their coverage band.
SELECT *, CASE WHEN stock_end IS NULL OR units_sold IS NULL THEN 'Unknown'
               WHEN stock_end <= 0 THEN 'Zero'
               WHEN units_sold <= 0 THEN 'No_Demand'
               WHEN 30 * stock_end / units_sold < 30 THEN 'Low'
               WHEN 30 * stock_end / units_sold > 180 THEN 'Overstock'
               ELSE 'Healthy' END AS band
FROM {{mart_inventory_monthly}}
WHERE year = 2025 AND (stock_begin > 0 OR stock_end > 0 OR units_sold > 0 OR units_replenished > 0)
