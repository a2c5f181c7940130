SELECT metric, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (VALUES ('PO_FillRate_Year'), ('PO_LT_Actual_Avg'), ('PO_LT_Planned_Avg'), ('PO_Pct_Late'),
             ('Invoices_Pct_Late'), ('Payment_Delay_Days_Avg')) AS metrics(metric)
LEFT JOIN (
    UNPIVOT {{mart_supplier_scorecard}}
    ON po_fillrate_year, po_lt_actual_avg, po_lt_planned_avg, po_pct_late, invoices_pct_late,
       payment_delay_days_avg
    INTO NAME column_name VALUE value
) ON column_name = lower(metric)
GROUP BY metric
