WITH positions AS (
    SELECT product_id, store_id, max(stock_end) FILTER (yearmonth = '202512') AS stock_units,
           avg(sold) AS monthly_demand, stddev_pop(sold) AS demand_deviation
    FROM (SELECT *, CASE WHEN units_sold < 0 THEN 0 ELSE units_sold END AS sold FROM {{monthly_stock}})
    WHERE month // 12 = 2025
    GROUP BY product_id, store_id
), lead_times AS (
    SELECT product_id, avg(lead_time_days_actual) AS lead_time_days,
           stddev_pop(lead_time_days_actual) AS lead_deviation
    FROM {{dated_order_lines}}
    WHERE arrival_month // 12 = 2025 AND lead_time_days_actual >= 0
    GROUP BY product_id
)
SELECT product_id, store_id, stock_units, monthly_demand, lead_time_days,
       1.6448536269514722 * sqrt(lead_time_days / 30 * demand_deviation ^ 2
                                 + (monthly_demand * lead_deviation / 30) ^ 2) AS safety_stock,
       monthly_demand * lead_time_days / 30 + safety_stock AS reorder_point,
       coalesce(stock_units < reorder_point, false) AS below_reorder_point
FROM positions LEFT JOIN lead_times USING (product_id)
WHERE stock_units IS NOT NULL
