SELECT *
FROM {{fact_purchase_orders}}
WHERE po_id IS NOT NULL AND po_line_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY po_id, po_line_id
    ORDER BY date_id_actualarrival IS NULL, loaded_at DESC, supplier_id, product_id, store_id,
             date_id_po, date_id_expectedarrival, date_id_actualarrival,
             order_qty, received_qty, lead_time_days_planned, lead_time_days_actual, is_late, currency_id
)
