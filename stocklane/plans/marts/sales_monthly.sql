SELECT product_id, store_id, computed_month AS yearmonth,
       coalesce(sum(units_sold), 0) AS units_sold_month,
       coalesce(sum(net_sales), 0)::DOUBLE AS net_sales_month,
       coalesce(sum(gross_profit), 0)::DOUBLE AS gross_profit_month
FROM {{fact_sales}} LEFT JOIN {{calendar}} USING (date_id)
GROUP BY product_id, store_id, computed_month
