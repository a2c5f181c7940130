WITH landings(table_name, loaded_at, date_id) AS (
    SELECT 'fact_sales', loaded_at, date_id FROM {{fact_sales}}
    UNION ALL SELECT 'fact_returns', loaded_at, date_id_return FROM {{fact_returns}}
    UNION ALL SELECT 'fact_inventory_snapshot', loaded_at, date_id FROM {{fact_inventory_snapshot}}
    UNION ALL SELECT 'fact_logistics_events', loaded_at, date_id_event FROM {{fact_logistics_events}}
    UNION ALL
    SELECT 'fact_purchase_orders', loaded_at, coalesce(date_id_actualarrival, date_id_po)
    FROM {{fact_purchase_orders}}
    UNION ALL
    SELECT 'fact_supplier_invoices', loaded_at, coalesce(date_id_paid, date_id_invoice)
    FROM {{fact_supplier_invoices}}
)
SELECT table_name,
       (DATE '1970-01-01' + floor(epoch(loaded_at) / 86400)::INTEGER - day)::INTEGER AS delay_days,
       count(*) AS n_rows,
       CASE WHEN delay_days IS NOT NULL THEN
           sum(n_rows) OVER (PARTITION BY table_name ORDER BY delay_days)
           / sum(n_rows) OVER (PARTITION BY table_name, delay_days IS NULL) END AS landed_share
FROM landings LEFT JOIN {{dates}} USING (date_id)
GROUP BY table_name, delay_days
