SELECT *, po_units_received_year / nullif(po_units_ordered_year, 0) AS po_fillrate_year,
       po_late_count / nullif(po_lines_count, 0) AS po_pct_late
FROM (
    SELECT supplier_id, year,
           count(DISTINCT po_id) AS po_lines_count,
           coalesce(sum(order_qty), 0) AS po_units_ordered_year,
           coalesce(sum(received_qty), 0) AS po_units_received_year,
           avg(lead_time_days_planned) AS po_lt_planned_avg,
           avg(lead_time_days_actual) AS po_lt_actual_avg,
           count(*) FILTER (is_late = 1) AS po_late_count
    FROM {{fact_purchase_orders}} LEFT JOIN {{calendar}} ON date_id = date_id_po
    GROUP BY supplier_id, year
)
