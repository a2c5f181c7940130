SELECT invoice_id, supplier_id, po_id, po_line_id, invoice_date, due_date, paid_date, delay_days,
       coalesce(delay_days > 0, false) AS is_payment_late,
       coalesce(delay_days <> payment_delay_days, false) AS stored_differs
FROM {{dated_invoices}}
