SELECT product_id, store_id, yearmonth, month, max(stock_begin) AS stock_begin, max(units_sold) AS units_sold,
       max(units_replenished) AS units_replenished, max(units_shrinkage) AS units_shrinkage,
       max(stock_end) AS stock_end
FROM {{fact_inventory_snapshot}} JOIN {{dates}} USING (date_id)
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND month IS NOT NULL
GROUP BY product_id, store_id, yearmonth, month
