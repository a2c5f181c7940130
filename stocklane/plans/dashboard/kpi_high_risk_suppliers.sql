SELECT supplier_id, row_number() OVER (ORDER BY round(risk_score, 9) DESC, supplier_id)::INTEGER AS risk_rank,
       risk_score, supplier_name, ordered AS units_ordered
FROM {{kpi_supplier_risk_score}} JOIN {{review_year_suppliers}} USING (supplier_id)
WHERE risk_score IS NOT NULL
QUALIFY risk_rank <= 10
