SELECT i.*, billed.year, billed.day AS invoice_date, due.day AS due_date, paid.day AS paid_date,
       (paid.day - due.day)::INTEGER AS delay_days
FROM {{fact_supplier_invoices}} i
LEFT JOIN {{calendar}} billed ON billed.date_id = date_id_invoice
LEFT JOIN {{calendar}} due ON due.date_id = date_id_due
LEFT JOIN {{calendar}} paid ON paid.date_id = date_id_paid
