WITH traded AS (
    SELECT product_id, sum(units_sold) AS units, coalesce(sum(gross_profit), 0) AS profit,
           coalesce(sum(net_sales), 0) - profit AS cost
    FROM {{review_year_sales}}
    GROUP BY product_id HAVING units > 0
), held AS (
    SELECT product_id, sum(stock) / 12 AS average_stock
    FROM (SELECT product_id, max(stock_end) AS stock
          FROM {{fact_inventory_snapshot}} JOIN {{dates}} USING (date_id)
          WHERE month // 12 = 2025
          GROUP BY product_id, store_id, month)
    GROUP BY product_id
)
SELECT category, count(*) AS products, sum(cost)::DOUBLE AS cost_of_goods, sum(profit)::DOUBLE AS gross_profit,
       sum(coalesce(average_stock, 0) * cost / units) AS avg_stock_value,
       cost_of_goods / nullif(avg_stock_value, 0) AS turns,
       gross_profit / nullif(avg_stock_value, 0) AS margin_return
FROM traded LEFT JOIN held USING (product_id) LEFT JOIN {{product_labels}} USING (product_id)
GROUP BY category
