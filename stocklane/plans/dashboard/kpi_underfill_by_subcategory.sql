SELECT subcategory, sum(ordered) AS units_ordered, sum(short) AS underfill_units,
       underfill_units / nullif(units_ordered, 0) AS underfill_share
FROM {{underfilled_receipts}} LEFT JOIN {{dim_product}} USING (product_id)
GROUP BY subcategory
