WITH history AS (
    SELECT product_id, store_id, closing.stock_end AS stock_units, closing.month - m.month AS age,
           greatest(coalesce(m.units_replenished, 0), 0) AS receipts
    FROM {{monthly_stock}} closing JOIN {{monthly_stock}} m USING (product_id, store_id)
    WHERE closing.yearmonth = '202512' AND closing.stock_end > 0 AND m.month <= closing.month
), assigned AS (
    SELECT *, least(stock_units, so_far) - least(stock_units, so_far - receipts) AS units
    FROM (SELECT *, sum(receipts) OVER (PARTITION BY product_id, store_id ORDER BY age) AS so_far FROM history)
)
SELECT product_id, store_id, stock_units,
       coalesce(sum(units) FILTER (age <= 2), 0) AS units_0_2,
       coalesce(sum(units) FILTER (age BETWEEN 3 AND 5), 0) AS units_3_5,
       coalesce(sum(units) FILTER (age BETWEEN 6 AND 11), 0) AS units_6_11,
       coalesce(sum(units) FILTER (age >= 12), 0) AS units_12_plus,
       stock_units - sum(units) AS units_unexplained
FROM assigned
GROUP BY product_id, store_id, stock_units
