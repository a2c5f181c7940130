SELECT * FROM {{fact_sales}} JOIN {{dates}} USING (date_id)
WHERE product_id IS NOT NULL AND month // 12 = 2025
