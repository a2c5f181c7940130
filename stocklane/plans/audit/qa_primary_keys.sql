WITH counts(subject, n_total, keyed, keys) AS (
    SELECT 'dim_date', count(*), count(date_id), count(DISTINCT date_id) FROM {{dim_date}}
    UNION ALL SELECT 'dim_store', count(*), count(store_id), count(DISTINCT store_id) FROM {{dim_store}}
    UNION ALL
    SELECT 'dim_product', count(*), count(product_id), count(DISTINCT product_id) FROM {{dim_product}}
    UNION ALL
    SELECT 'dim_supplier', count(*), count(supplier_id), count(DISTINCT supplier_id) FROM {{dim_supplier}}
    UNION ALL
    SELECT 'dim_channel', count(*), count(channel_id), count(DISTINCT channel_id) FROM {{dim_channel}}
    UNION ALL
    SELECT 'dim_currency', count(*), count(currency_id), count(DISTINCT currency_id) FROM {{dim_currency}}
    UNION ALL
    SELECT 'fact_logistics_events', count(*), count(event_id), count(DISTINCT event_id)
    FROM {{fact_logistics_events}}
    UNION ALL
    SELECT 'fact_purchase_orders', count(*), count(po_id || po_line_id),
           count(DISTINCT (po_id, po_line_id)) FILTER (po_id || po_line_id IS NOT NULL)
    FROM {{fact_purchase_orders}}
    UNION ALL
    SELECT 'fact_inventory_snapshot', count(*), count(date_id || product_id || store_id),
           count(DISTINCT (date_id, product_id, store_id))
               FILTER (date_id || product_id || store_id IS NOT NULL)
    FROM {{fact_inventory_snapshot}}
)
SELECT *, n_bad / nullif(n_total, 0) AS share, CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (
    SELECT 'missing_key' AS check_name, subject, n_total - keyed AS n_bad, n_total FROM counts
    UNION ALL SELECT 'duplicate_key', subject, keyed - keys, n_total FROM counts
)
