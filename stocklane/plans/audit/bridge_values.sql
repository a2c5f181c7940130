-- One row per fact row and bridge metric that it feeds.
SELECT product_id, store_id, date_id, loaded_at,
       unnest(['units_sold_month', 'net_sales_month', 'gross_profit_month']) AS metric,
       unnest([units_sold, NULL, NULL]) AS quantity, unnest([NULL, net_sales, gross_profit]) AS amount
FROM {{fact_sales}}
UNION ALL
SELECT product_id, store_id, date_id_return, loaded_at, 'return_qty_month', return_qty, NULL
FROM {{fact_returns}}
UNION ALL
SELECT product_id, store_id, date_id, loaded_at,
       unnest(['units_replenished_month', 'units_shrinkage_month', 'stock_end_month']),
       unnest([units_replenished, units_shrinkage, stock_end]), NULL
FROM {{fact_inventory_snapshot}}
UNION ALL
SELECT product_id, store_id, date_id_actualarrival, loaded_at,
       unnest(['po_qty_ordered_month', 'po_qty_received_month']), unnest([order_qty, received_qty]), NULL
FROM {{fact_purchase_orders}}
