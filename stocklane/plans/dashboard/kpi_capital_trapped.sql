SELECT category, count(*) AS positions, sum(stock_end) AS trapped_units,
       coalesce(sum(stock_end * unit_cost), 0) AS trapped_value,
       coalesce(sum(stock_end) FILTER (unit_cost IS NULL), 0) AS uncosted_units
FROM {{banded_positions}}
LEFT JOIN (
    SELECT product_id, (sum(net_sales_month) - sum(gross_profit_month)) / sum(units_sold_month) AS unit_cost
    FROM {{mart_bridge}}
    WHERE regexp_full_match(yearmonth, '2025(0[1-9]|1[0-2])')
    GROUP BY product_id
    HAVING sum(units_sold_month) > 0
) USING (product_id)
WHERE yearmonth = '202512' AND band IN ('Overstock', 'No_Demand')
GROUP BY category
