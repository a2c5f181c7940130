SELECT p.*, risk_score AS top_risk_score
FROM (
    SELECT product_id, count(*) AS suppliers, sum(units) AS units_ordered,
           first(supplier_id ORDER BY units DESC, supplier_id) AS top_supplier_id,
           max(fraction) AS top_share, sum(fraction * fraction) AS concentration
    FROM (SELECT *, units / sum(units) OVER (PARTITION BY product_id) AS fraction FROM {{sourced_volumes}})
    GROUP BY product_id
) p
LEFT JOIN {{kpi_supplier_risk_score}} ON supplier_id = top_supplier_id
