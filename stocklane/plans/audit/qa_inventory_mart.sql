WITH counts AS (
    SELECT count(*) AS n_total,
           count(*) - count(DISTINCT (date_id, product_id, store_id)) AS duplicate_grain,
           abs(count(*) - (SELECT count(*) FROM fact_inventory_snapshot)) AS row_count,
           count(*) FILTER (round_even(stock_begin - units_sold + units_replenished + units_returned_resellable
                                       - units_shrinkage - stock_end, 6) IS DISTINCT FROM 0) AS stock_balance
    FROM {{mart_inventory_monthly}}
)
SELECT check_name, 'mart_inventory_monthly' AS subject, n_bad, n_total, n_bad / nullif(n_total, 0) AS share,
       CASE WHEN n_bad > 0 AND (check_name <> 'stock_balance' OR share > 0.03) THEN 'FAIL'
            ELSE 'PASS' END AS status
FROM (UNPIVOT counts ON duplicate_grain, row_count, stock_balance INTO NAME check_name VALUE n_bad)
