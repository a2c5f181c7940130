SELECT supplier_id, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS years,
       sum(po_units_received_year) / nullif(sum(po_units_ordered_year), 0) AS fill_rate,
       sum(po_units_ordered_year) - sum(po_units_received_year) AS underfill_units,
       2025 BETWEEN first_year AND last_year AS covers_review_year
FROM (SELECT *, year - row_number() OVER (PARTITION BY supplier_id ORDER BY year) AS run
      FROM {{supplier_po_yearly}}
      WHERE supplier_id IS NOT NULL AND year IS NOT NULL AND po_fillrate_year < 0.95)
GROUP BY supplier_id, run
HAVING count(*) >= 2
