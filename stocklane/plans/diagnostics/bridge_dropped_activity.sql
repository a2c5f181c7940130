SELECT source, a.yearmonth, count(*) AS n_groups,
       count(*) FILTER (units_sold_month IS NULL) AS n_dropped,
       coalesce(sum(a.units), 0) AS units,
       coalesce(sum(a.units) FILTER (units_sold_month IS NULL), 0) AS units_dropped,
       n_dropped / n_groups AS dropped_share
FROM (
    SELECT 'returns' AS source, product_id, store_id, yearmonth, return_qty_month AS units
    FROM {{returns_monthly}}
    UNION ALL SELECT 'inventory', product_id, store_id, yearmonth, stock_end_month FROM {{inventory_monthly}}
    UNION ALL SELECT 'orders', product_id, store_id, yearmonth, po_qty_received_month FROM {{po_monthly}}
) a
LEFT JOIN {{sales_monthly}} s
    ON (a.product_id, a.store_id, a.yearmonth) IS NOT DISTINCT FROM (s.product_id, s.store_id, s.yearmonth)
GROUP BY source, a.yearmonth
