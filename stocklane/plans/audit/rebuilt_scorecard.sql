SELECT coalesce(o.grain, i.grain) AS grain,
       MAP {'po_lines_count': lines, 'po_units_ordered_year': ordered, 'po_units_received_year': received,
            'po_lt_planned_avg': planned, 'po_lt_actual_avg': actual, 'po_late_count': o.late,
            'invoices_count': invoices, 'invoiced_amount_year': amount, 'payment_delay_days_avg': delay,
            'invoices_late_count': i.late} AS figures
FROM (
    SELECT [supplier_id, year::VARCHAR] AS grain, count(po_line_id) AS lines,
           coalesce(sum(order_qty), 0) AS ordered, coalesce(sum(received_qty), 0) AS received,
           avg(lead_time_days_planned) AS planned, avg(lead_time_days_actual) AS actual,
           count(*) FILTER (is_late_po = 1) AS late
    FROM {{fact_purchase_orders}} LEFT JOIN {{calendar}} ON date_id = date_id_po
    GROUP BY supplier_id, year
) o
FULL JOIN (
    SELECT [supplier_id, year::VARCHAR] AS grain, count(DISTINCT invoice_id) AS invoices,
           coalesce(sum(invoiced_amount), 0)::DOUBLE AS amount, avg(payment_delay_days) AS delay,
           count(*) FILTER (is_invoice_late = 1) AS late
    FROM {{fact_supplier_invoices}} LEFT JOIN {{calendar}} ON date_id = date_id_invoice
    GROUP BY supplier_id, year
) i ON o.grain IS NOT DISTINCT FROM i.grain
