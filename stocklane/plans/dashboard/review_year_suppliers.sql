-- Each known supplier of the review year once.
SELECT supplier_id, po_units_ordered_year AS ordered, po_units_received_year AS received,
       po_fillrate_year AS fill_rate, po_pct_late AS late_share,
       po_lt_actual_avg - po_lt_planned_avg AS delay_days,
       min(reliability_score) AS reliability_score, min(supplier_name) AS supplier_name
FROM {{mart_supplier_scorecard}}
WHERE year = 2025 AND supplier_id IS NOT NULL
GROUP BY ALL
