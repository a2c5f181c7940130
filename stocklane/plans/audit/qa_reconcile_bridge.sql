WITH counts(check_name, subject, n_bad, n_total) AS (
    SELECT 'duplicate_grain', 'mart_bridge', count(*) - count(DISTINCT (product_id, store_id, yearmonth)),
           count(*)
    FROM {{mart_bridge}}
    UNION ALL
    SELECT 'duplicate_grain', 'raw_bridge', count(*) - count(DISTINCT grain), count(*) FROM {{rebuilt_bridge}}
    UNION ALL
    SELECT 'key_presence', 'both', count(mart) FILTER (rebuilt IS NOT NULL), count(*) FROM {{paired_bridge}}
    UNION ALL SELECT 'key_presence', 'left_only', count(*) - count(rebuilt), count(*) FROM {{paired_bridge}}
    UNION ALL SELECT 'key_presence', 'right_only', count(*) - count(mart), count(*) FROM {{paired_bridge}}
    UNION ALL
    SELECT 'metric_diff', metric, count(*) FILTER (abs(mart[metric] - rebuilt[metric]) > 0.000001),
           count(coalesce(mart, rebuilt))
    FROM unnest(['units_sold_month', 'net_sales_month', 'gross_profit_month', 'return_qty_month',
                 'units_replenished_month', 'units_shrinkage_month', 'stock_end_month',
                 'po_qty_ordered_month', 'po_qty_received_month']) AS metrics(metric)
    LEFT JOIN {{paired_bridge}} ON true
    GROUP BY metric
)
SELECT *, n_bad / nullif(n_total, 0) AS share,
       CASE WHEN check_name = 'key_presence' THEN 'INFO' WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM counts
