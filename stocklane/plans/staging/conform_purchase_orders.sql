SELECT po_id, po_line_id, supplier_id, date_id_po,
       order_qty, received_qty, lead_time_days_planned, lead_time_days_actual,
       is_late AS late_tristate,
       coalesce(is_late, 0) AS late_binary,
       received_qty / nullif(order_qty, 0) AS fill_ratio
FROM {{fact_purchase_orders}}
