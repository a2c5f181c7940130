WITH spells AS (
    SELECT product_id, store_id, min(yearmonth) AS first_month, max(yearmonth) AS last_month,
           count(*)::INTEGER AS months, max(month) + 1 AS month
    FROM (SELECT *, month - row_number() OVER (PARTITION BY product_id, store_id ORDER BY month) AS spell
          FROM {{monthly_stock}} WHERE stock_end <= 0)
    GROUP BY product_id, store_id, spell
)
SELECT product_id, store_id, first_month, last_month, months, coalesce(stock_end > 0, false) AS restocked
FROM spells LEFT JOIN {{monthly_stock}} USING (product_id, store_id, month)
