SELECT product_id, store_id, computed_month AS yearmonth,
       coalesce(sum(units_replenished), 0) AS units_replenished_month,
       coalesce(sum(units_shrinkage), 0) AS units_shrinkage_month,
       max(stock_end) AS stock_end_month
FROM {{fact_inventory_snapshot}} LEFT JOIN {{calendar}} USING (date_id)
GROUP BY product_id, store_id, computed_month
