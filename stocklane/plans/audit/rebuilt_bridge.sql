WITH metrics AS (
    SELECT product_id, store_id, yearmonth, metric,
           CASE WHEN metric = 'stock_end_month' THEN max(quantity)
                ELSE coalesce(sum(quantity), sum(amount)::DOUBLE, 0) END AS value
    FROM {{bridge_values}} LEFT JOIN (SELECT DISTINCT date_id, yearmonth FROM {{calendar}}) USING (date_id)
    GROUP BY product_id, store_id, yearmonth, metric
)
SELECT [product_id, store_id, yearmonth] AS grain, map_from_entries(list((metric, value))) AS figures
FROM metrics
GROUP BY product_id, store_id, yearmonth
HAVING bool_or(metric = 'units_sold_month')
