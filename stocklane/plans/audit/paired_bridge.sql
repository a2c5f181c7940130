-- Each mart row beside its rebuild, both as maps from metric to value; null where a side has no row.
SELECT m.figures AS mart, r.figures AS rebuilt
FROM (
    SELECT [product_id, store_id, yearmonth] AS grain,
           MAP {'units_sold_month': units_sold_month, 'net_sales_month': net_sales_month,
                'gross_profit_month': gross_profit_month, 'return_qty_month': return_qty_month,
                'units_replenished_month': units_replenished_month,
                'units_shrinkage_month': units_shrinkage_month, 'stock_end_month': stock_end_month,
                'po_qty_ordered_month': po_qty_ordered_month,
                'po_qty_received_month': po_qty_received_month} AS figures
    FROM {{mart_bridge}}
) m
FULL JOIN {{rebuilt_bridge}} r ON m.grain IS NOT DISTINCT FROM r.grain
