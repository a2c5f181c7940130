SELECT years.*, supplier_name, supplier_category, region, country, reliability_score, contract_type
FROM (
    SELECT coalesce(o.supplier_id, i.supplier_id) AS supplier_id, coalesce(o.year, i.year) AS year,
           o.* EXCLUDE (supplier_id, year), i.* EXCLUDE (supplier_id, year)
    FROM {{supplier_po_yearly}} o
    FULL JOIN {{supplier_invoice_yearly}} i
        ON o.supplier_id IS NOT DISTINCT FROM i.supplier_id AND o.year IS NOT DISTINCT FROM i.year
) AS years
LEFT JOIN {{dim_supplier}} USING (supplier_id)
