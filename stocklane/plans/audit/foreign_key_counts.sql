-- Every foreign key value with its rows. Each column also has a null row, so that empty ones appear.
WITH cells AS (
    SELECT 'fact_sales' AS fact, * FROM {{fact_sales}}
    UNION ALL BY NAME SELECT 'fact_returns' AS fact, * FROM {{fact_returns}}
    UNION ALL BY NAME SELECT 'fact_inventory_snapshot' AS fact, * FROM {{fact_inventory_snapshot}}
    UNION ALL BY NAME SELECT 'fact_purchase_orders' AS fact, * FROM {{fact_purchase_orders}}
    UNION ALL BY NAME SELECT 'fact_supplier_invoices' AS fact, * FROM {{fact_supplier_invoices}}
    UNION ALL BY NAME SELECT 'fact_logistics_events' AS fact, * FROM {{fact_logistics_events}}
), used AS (
    SELECT fact, name, value, count(*) AS n_rows
    FROM (UNPIVOT cells ON COLUMNS('(date|product|store|supplier|channel|currency)_id'))
    GROUP BY fact, name, value
), rules AS (
    SELECT fact, unnest(string_split(names, ' ')) AS name
    FROM (VALUES
        ('fact_sales', 'date_id product_id store_id channel_id currency_id'),
        ('fact_returns', 'date_id date_id_return product_id store_id channel_id currency_id'),
        ('fact_inventory_snapshot', 'date_id product_id store_id'),
        ('fact_purchase_orders', 'supplier_id product_id store_id currency_id'),
        ('fact_purchase_orders', 'date_id_po date_id_expectedarrival date_id_actualarrival'),
        ('fact_supplier_invoices', 'supplier_id currency_id date_id_invoice date_id_due date_id_paid'),
        ('fact_logistics_events', 'date_id_event from_store_id to_store_id product_id supplier_id channel_id')
    ) AS keys(fact, names)
), listed AS (
    SELECT 'date_id' AS key_name, date_id AS key_value FROM {{dim_date}}
    UNION SELECT 'product_id', product_id FROM {{dim_product}}
    UNION SELECT 'store_id', store_id FROM {{dim_store}}
    UNION SELECT 'supplier_id', supplier_id FROM {{dim_supplier}}
    UNION SELECT 'channel_id', channel_id FROM {{dim_channel}}
    UNION SELECT 'currency_id', currency_id FROM {{dim_currency}}
)
SELECT fact || '.' || name AS subject, value, n_rows, value IS NOT NULL AND key_value IS NULL AS is_orphan
FROM rules
LEFT JOIN used USING (fact, name)
LEFT JOIN listed ON key_value = value AND key_name = regexp_extract(name, '[a-z]+_id')
