SELECT product_id, store_id, month, coalesce(sum(units_sold), 0) AS units
FROM {{fact_sales}} JOIN {{dates}} USING (date_id)
WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND month IS NOT NULL
GROUP BY product_id, store_id, month
