SELECT unnest(['FillRate_lt_0.95_Pct', 'FillRate_gt_1.02_Pct',
               'PO_Pct_Late_gt_0.10_Share', 'Invoices_Pct_Late_gt_0.10_Share']) AS metric,
       unnest(counts) / nullif(n, 0) AS value
FROM (
    SELECT count(*) AS n,
           [count(*) FILTER (po_fillrate_year < 0.95), count(*) FILTER (po_fillrate_year > 1.02),
            count(*) FILTER (po_pct_late > 0.10), count(*) FILTER (invoices_pct_late > 0.10)] AS counts
    FROM {{mart_supplier_scorecard}}
)
