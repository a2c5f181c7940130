-- Each invoice line once, however often it was sent.
SELECT invoice_id, po_id, po_line_id, supplier_id, currency_id, min(billed.day) AS invoice_day,
       min(due.day) AS due_day, min(paid.day) AS paid_day, max(invoiced_amount) AS amount,
       count(date_id_paid) > 0 AS is_paid
FROM {{fact_supplier_invoices}}
LEFT JOIN {{dates}} billed ON billed.date_id = date_id_invoice
LEFT JOIN {{dates}} due ON due.date_id = date_id_due
LEFT JOIN {{dates}} paid ON paid.date_id = date_id_paid
GROUP BY invoice_id, po_id, po_line_id, supplier_id, currency_id
