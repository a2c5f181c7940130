WITH figures AS (
    SELECT table_name, kind, unnest(string_split(names, ' ')) AS column_name
    FROM (VALUES
        ('dim_date', 'number', 'calendar_year monthnumber'),
        ('dim_store', 'number', 'is_store is_dc'),
        ('dim_supplier', 'number', 'reliability_score'),
        ('fact_sales', 'number', 'units_sold'),
        ('fact_sales', 'money', 'net_sales gross_profit'),
        ('fact_returns', 'number', 'return_qty'),
        ('fact_inventory_snapshot', 'number', 'stock_begin units_sold units_replenished'),
        ('fact_inventory_snapshot', 'number', 'units_returned_resellable units_shrinkage stock_end'),
        ('fact_purchase_orders', 'number', 'order_qty received_qty lead_time_days_planned lead_time_days_actual'),
        ('fact_purchase_orders', 'flag', 'is_late is_late_po'),
        ('fact_supplier_invoices', 'money', 'invoiced_amount'),
        ('fact_supplier_invoices', 'number', 'payment_delay_days'),
        ('fact_supplier_invoices', 'flag', 'is_invoice_late'),
        ('fact_logistics_events', 'number', 'units_moved units_planned units_damaged'),
        ('fact_logistics_events', 'number', 'transit_days_actual transit_days_planned'),
        ('fact_logistics_events', 'flag', 'is_late')
    ) AS kinds(table_name, kind, names)
), raw_rows AS (
    SELECT 'dim_date' AS table_name, * FROM dim_date
    UNION ALL BY NAME SELECT 'dim_store' AS table_name, * FROM dim_store
    UNION ALL BY NAME SELECT 'dim_supplier' AS table_name, * FROM dim_supplier
    UNION ALL BY NAME SELECT 'fact_sales' AS table_name, * FROM fact_sales
    UNION ALL BY NAME SELECT 'fact_returns' AS table_name, * FROM fact_returns
    UNION ALL BY NAME SELECT 'fact_inventory_snapshot' AS table_name, * FROM fact_inventory_snapshot
    UNION ALL BY NAME SELECT 'fact_purchase_orders' AS table_name, * FROM fact_purchase_orders
    UNION ALL BY NAME SELECT 'fact_supplier_invoices' AS table_name, * FROM fact_supplier_invoices
    UNION ALL BY NAME SELECT 'fact_logistics_events' AS table_name, * FROM fact_logistics_events
), texts AS (
    SELECT table_name, column_name, cell, count(*) AS n,
           trim(cell, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (UNPIVOT raw_rows ON COLUMNS(* EXCLUDE (table_name, loaded_at)) INTO NAME column_name VALUE cell)
    WHERE cell NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
                       '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
    GROUP BY table_name, column_name, cell
), checked AS (
    SELECT *, CASE WHEN kind = 'flag' THEN lower(bare) IN ('1', 'true', 'y', 'yes', '0', 'false', 'n', 'no')
                   WHEN NOT regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN false
                   WHEN kind = 'money' THEN TRY_CAST(bare AS DECIMAL(18, 4)) IS NOT NULL
                   ELSE coalesce(isfinite(TRY_CAST(bare AS DOUBLE)), false) END AS valid
    FROM figures LEFT JOIN texts USING (table_name, column_name)
)
SELECT table_name, column_name, kind, coalesce(size, 0) AS n_rows,
       (n_rows - coalesce(sum(n), 0))::BIGINT AS n_missing,
       coalesce(sum(n) FILTER (NOT valid), 0)::BIGINT AS n_unreadable,
       coalesce(sum(n) FILTER (valid), 0)::BIGINT AS n_valid,
       n_unreadable / size AS unreadable_share,
       first(cell ORDER BY n DESC, cell) FILTER (NOT valid) AS top_unreadable
FROM checked
LEFT JOIN (SELECT table_name, count(*) AS size FROM raw_rows GROUP BY table_name) USING (table_name)
GROUP BY table_name, column_name, kind, size
