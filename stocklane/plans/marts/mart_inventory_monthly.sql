SELECT date_id, product_id, store_id, yearmonth, year,
       stock_begin, units_sold, units_replenished, units_returned_resellable, units_shrinkage, stock_end,
       brand, category, subcategory, price_band, lifecycle_flag, store_type, country, region
FROM {{fact_inventory_snapshot}}
LEFT JOIN {{calendar}} USING (date_id)
LEFT JOIN {{dim_product}} USING (product_id)
LEFT JOIN {{dim_store}} USING (store_id)
