-- Each mart row beside its rebuild, both as maps from metric to value; null where a side has no row.
SELECT m.figures AS mart, r.figures AS rebuilt
FROM (
    SELECT [supplier_id, year::VARCHAR] AS grain,
           MAP {'po_lines_count': po_lines_count, 'po_units_ordered_year': po_units_ordered_year,
                'po_units_received_year': po_units_received_year, 'po_lt_planned_avg': po_lt_planned_avg,
                'po_lt_actual_avg': po_lt_actual_avg, 'po_late_count': po_late_count,
                'invoices_count': invoices_count, 'invoiced_amount_year': invoiced_amount_year,
                'payment_delay_days_avg': payment_delay_days_avg,
                'invoices_late_count': invoices_late_count} AS figures
    FROM {{mart_supplier_scorecard}}
) m
FULL JOIN {{rebuilt_scorecard}} r ON m.grain IS NOT DISTINCT FROM r.grain
