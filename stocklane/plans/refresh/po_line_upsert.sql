SELECT po_id, po_line_id, supplier_id, product_id, store_id,
       date_id_po, date_id_expectedarrival, date_id_actualarrival,
       order_qty, received_qty, lead_time_days_planned, lead_time_days_actual, is_late
FROM {{current_order_lines}}
