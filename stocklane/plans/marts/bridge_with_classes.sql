SELECT s.*, return_qty_month, units_replenished_month, units_shrinkage_month, stock_end_month,
       po_qty_ordered_month, po_qty_received_month, po_lt_actual_avg,
       brand, category, subcategory, price_band, lifecycle_flag, store_type, country, region,
       abc_class, xyz_class
FROM {{sales_monthly}} s
LEFT JOIN {{returns_monthly}} r
    ON (r.product_id, r.store_id, r.yearmonth) IS NOT DISTINCT FROM (s.product_id, s.store_id, s.yearmonth)
LEFT JOIN {{inventory_monthly}} i
    ON (i.product_id, i.store_id, i.yearmonth) IS NOT DISTINCT FROM (s.product_id, s.store_id, s.yearmonth)
LEFT JOIN {{po_monthly}} o
    ON (o.product_id, o.store_id, o.yearmonth) IS NOT DISTINCT FROM (s.product_id, s.store_id, s.yearmonth)
LEFT JOIN {{dim_product}} p ON p.product_id = s.product_id
LEFT JOIN {{dim_store}} l ON l.store_id = s.store_id
