SELECT *, invoices_late_count / nullif(invoices_count, 0) AS invoices_pct_late
FROM (
    SELECT supplier_id, year,
           count(DISTINCT invoice_id) AS invoices_count,
           coalesce(sum(invoiced_amount), 0)::DOUBLE AS invoiced_amount_year,
           avg(delay_days) AS payment_delay_days_avg,
           count(*) FILTER (delay_days > 0) AS invoices_late_count
    FROM {{dated_invoices}}
    GROUP BY supplier_id, year
)
