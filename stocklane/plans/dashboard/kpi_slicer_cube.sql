SELECT grouping(yearmonth, category, region, store_type)::INTEGER AS rolled_up,
       yearmonth, category, region, store_type,
       count(*) AS active_positions, count(DISTINCT product_id) AS products,
       coalesce(sum(stock_end), 0) AS stock_units,
       avg((band = 'Zero')::INTEGER) AS zero_share,
       avg((band = 'Low')::INTEGER) AS low_share,
       avg((band IN ('Overstock', 'No_Demand'))::INTEGER) AS overstock_share
FROM {{banded_positions}}
GROUP BY CUBE (yearmonth, category, region, store_type)
HAVING count(*) > 0
