WITH months AS (
    SELECT product_id, store_id, yearmonth, month, stock_end, greatest(units_sold, 0) AS sold
    FROM {{monthly_stock}} WHERE stock_end IS NOT NULL AND units_sold IS NOT NULL
), empty AS (
    SELECT m.product_id, m.store_id, m.yearmonth, m.month // 12 AS year, m.sold AS units_sold,
           count(b.month)::INTEGER AS baseline_months, avg(b.sold) AS expected_units
    FROM months m LEFT JOIN months b
        ON (b.product_id, b.store_id) = (m.product_id, m.store_id) AND b.stock_end > 0
           AND m.month - b.month BETWEEN 1 AND 12
    WHERE m.stock_end <= 0
    GROUP BY m.product_id, m.store_id, m.yearmonth, m.month, m.sold
), profits AS (
    SELECT product_id, month // 12 AS year, coalesce(sum(gross_profit), 0) / sum(units_sold) AS unit_profit
    FROM {{fact_sales}} JOIN {{dates}} USING (date_id)
    WHERE store_id IS NOT NULL
    GROUP BY product_id, month // 12
    HAVING sum(units_sold) > 0
)
SELECT empty.* EXCLUDE (year),
       CASE WHEN baseline_months > 0 THEN greatest(expected_units - units_sold, 0) END AS lost_units,
       lost_units * unit_profit AS lost_profit
FROM empty LEFT JOIN profits USING (product_id, year)
