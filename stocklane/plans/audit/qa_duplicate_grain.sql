WITH counts(subject, n_total, keys) AS (
    SELECT 'mart_inventory_monthly', count(*), count(DISTINCT (date_id, product_id, store_id))
    FROM {{mart_inventory_monthly}}
    UNION ALL
    SELECT 'mart_bridge', count(*), count(DISTINCT (product_id, store_id, yearmonth)) FROM {{mart_bridge}}
    UNION ALL
    SELECT 'mart_supplier_scorecard', count(*), count(DISTINCT (supplier_id, year))
    FROM {{mart_supplier_scorecard}}
    UNION ALL
    SELECT 'mart_dc_flows', count(*), count(DISTINCT (yearmonth, from_store_id, to_store_id, flow_type))
    FROM {{mart_dc_flows}}
)
SELECT 'duplicate_grain' AS check_name, subject, n_total - keys AS n_bad, n_total,
       n_bad / nullif(n_total, 0) AS share, CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM counts
