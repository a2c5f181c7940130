SELECT product_id, yearmonth, po_qty_ordered_month AS ordered,
       greatest(po_qty_ordered_month - po_qty_received_month, 0) AS short
FROM {{po_monthly}}
WHERE regexp_full_match(yearmonth, '2025(0[1-9]|1[0-2])')
