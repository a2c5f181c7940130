SELECT po_id, po_line_id, count(*) AS n_rows, coalesce(sum(i.invoiced_amount), 0)::DOUBLE AS invoiced_amount
FROM {{fact_supplier_invoices}} i
ANTI JOIN {{fact_purchase_orders}} o
    ON o.po_id IS NOT DISTINCT FROM i.po_id AND o.po_line_id IS NOT DISTINCT FROM i.po_line_id
GROUP BY po_id, po_line_id
