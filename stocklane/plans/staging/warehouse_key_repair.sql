WITH facts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM (
        SELECT 'fact_sales' AS fact, * FROM {{fact_sales}}
        UNION ALL BY NAME SELECT 'fact_returns' AS fact, * FROM {{fact_returns}}
        UNION ALL BY NAME SELECT 'fact_inventory_snapshot' AS fact, * FROM {{fact_inventory_snapshot}}
        UNION ALL BY NAME SELECT 'fact_purchase_orders' AS fact, * FROM {{fact_purchase_orders}}
        UNION ALL BY NAME SELECT 'fact_supplier_invoices' AS fact, * FROM {{fact_supplier_invoices}}
        UNION ALL BY NAME SELECT 'fact_logistics_events' AS fact, * FROM {{fact_logistics_events}}
    )
), listed AS (
    SELECT 'date_id' AS key_name, date_id AS value FROM {{dim_date}}
    UNION SELECT 'product_id', product_id FROM {{dim_product}}
    UNION SELECT 'store_id', store_id FROM {{dim_store}}
    UNION SELECT 'supplier_id', supplier_id FROM {{dim_supplier}}
    UNION SELECT 'channel_id', channel_id FROM {{dim_channel}}
    UNION SELECT 'currency_id', currency_id FROM {{dim_currency}}
), loose AS (
    SELECT value, nullif(ltrim(regexp_replace(translate(
               regexp_replace(value, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
               'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '\.0$', ''), '0'), '') AS form
    FROM (SELECT value FROM listed UNION SELECT value FROM {{foreign_key_counts}})
), judged AS (
    SELECT subject, value, n_rows, is_orphan, coalesce(candidates, 0) AS candidates
    FROM (SELECT *, regexp_extract(subject, '[a-z]+_id') AS key_name FROM {{foreign_key_counts}})
    LEFT JOIN loose USING (value)
    LEFT JOIN (SELECT key_name, form, count(*) AS candidates FROM listed JOIN loose USING (value) GROUP BY ALL)
        USING (key_name, form)
), sizes AS (
    SELECT fact, count(*) AS total, count(failed.line) AS quarantined
    FROM facts LEFT JOIN (
        SELECT DISTINCT line
        FROM (UNPIVOT facts ON COLUMNS('(date|product|store|supplier|channel|currency)_id')) cells
        JOIN judged ON subject = fact || '.' || name AND judged.value = cells.value
        WHERE is_orphan AND candidates != 1
    ) failed ON failed.line = facts.line
    GROUP BY fact
)
SELECT subject, (coalesce(total, 0) - coalesce(sum(n_rows), 0))::BIGINT AS n_null,
       coalesce(sum(n_rows) FILTER (NOT is_orphan), 0)::BIGINT AS n_matched,
       coalesce(sum(n_rows) FILTER (is_orphan AND candidates = 1), 0)::BIGINT AS n_repairable,
       coalesce(sum(n_rows) FILTER (is_orphan AND candidates > 1), 0)::BIGINT AS n_ambiguous,
       coalesce(sum(n_rows) FILTER (is_orphan AND candidates = 0), 0)::BIGINT AS n_unknown,
       coalesce(total - quarantined, 0) AS rows_kept, coalesce(quarantined, 0) AS rows_quarantined
FROM judged LEFT JOIN sizes ON fact = split_part(subject, '.', 1)
GROUP BY subject, total, quarantined
