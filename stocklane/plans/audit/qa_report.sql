WITH linkage AS (
    SELECT (SELECT count(*) FROM {{qa_po_linkage}}) AS n_bad, count(DISTINCT (po_id, po_line_id)) AS n_total
    FROM {{fact_supplier_invoices}}
), findings AS (
    SELECT 1 AS stage, * FROM {{qa_foreign_keys}}
    UNION ALL
    SELECT 1, 'po_linkage', 'fact_supplier_invoices', n_bad, n_total, n_bad / nullif(n_total, 0),
           CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END
    FROM linkage
    UNION ALL SELECT 2, * FROM {{qa_inventory_mart}}
    UNION ALL SELECT 3, * FROM {{qa_reconcile_bridge}}
    UNION ALL SELECT 4, * FROM {{qa_reconcile_supplier}}
    UNION ALL SELECT 5, * FROM {{qa_reconcile_dc_flows}}
)
SELECT * FROM findings
UNION ALL
SELECT 6, 'verdict', 'all', count(*) FILTER (status = 'FAIL') AS failed, count(*), failed / count(*),
       CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END
FROM findings WHERE status IN ('PASS', 'FAIL')
