SELECT report, group_value, count(DISTINCT supplier_id) AS suppliers, count(DISTINCT year) AS years,
       coalesce(sum(po_lines_count), 0)::BIGINT AS po_lines,
       avg(po_fillrate_year) AS avg_fillrate,
       avg(po_lt_planned_avg) AS avg_lt_planned,
       avg(po_lt_actual_avg) AS avg_lt_actual,
       avg(po_pct_late) AS avg_po_pct_late,
       avg(invoices_pct_late) AS avg_invoices_pct_late,
       avg(payment_delay_days_avg) AS avg_payment_delay_days
FROM (
    SELECT 'by_region' AS report, region AS group_value, * FROM {{mart_supplier_scorecard}}
    UNION ALL
    SELECT 'by_category', supplier_category, * FROM {{mart_supplier_scorecard}}
    UNION ALL
    SELECT 'by_reliability_band',
           CASE WHEN reliability_score >= 0.9 THEN '>0.90' WHEN reliability_score >= 0.8 THEN '0.80–0.90'
                WHEN reliability_score < 0.8 THEN '<0.80' ELSE 'Unknown' END, *
    FROM {{mart_supplier_scorecard}}
    UNION ALL BY NAME
    SELECT 'by_reliability_band' AS report, unnest(['<0.80', '0.80–0.90', '>0.90']) AS group_value
)
GROUP BY report, group_value
