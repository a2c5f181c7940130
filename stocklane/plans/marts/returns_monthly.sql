SELECT product_id, store_id, computed_month AS yearmonth, coalesce(sum(return_qty), 0) AS return_qty_month
FROM {{fact_returns}} LEFT JOIN {{calendar}} c ON c.date_id = date_id_return
GROUP BY product_id, store_id, computed_month
