SELECT 2025 AS year, coalesce(sum(po_units_ordered_year), 0) AS units_ordered,
       coalesce(sum(po_units_received_year), 0) AS units_received,
       units_received / nullif(units_ordered, 0) AS fill_rate
FROM {{supplier_po_yearly}} s
WHERE s.year = 2025
