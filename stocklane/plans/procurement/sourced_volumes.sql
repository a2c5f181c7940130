SELECT product_id, supplier_id, sum(order_qty) AS units
FROM {{dated_order_lines}}
WHERE order_year = 2025 AND product_id IS NOT NULL AND supplier_id IS NOT NULL AND order_qty > 0
GROUP BY product_id, supplier_id
