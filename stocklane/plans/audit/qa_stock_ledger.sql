WITH months AS (
    SELECT s.*, previous.month AS previous_month, previous.stock_end AS previous_end,
           coalesce(d.units, 0) AS line_units,
           min(s.month) OVER (PARTITION BY s.product_id, s.store_id) AS first_month
    FROM {{monthly_stock}} s
    LEFT JOIN {{monthly_demand}} d USING (product_id, store_id, month)
    LEFT JOIN {{monthly_stock}} previous
        ON previous.product_id = s.product_id AND previous.store_id = s.store_id
           AND previous.month = s.month - 1
)
SELECT product_id, store_id, yearmonth, 'carry_over' AS kind, previous_end AS expected, stock_begin AS found
FROM months WHERE abs(previous_end - stock_begin) > 0.000001
UNION ALL
SELECT product_id, store_id, yearmonth, 'sales_mismatch', line_units, units_sold
FROM months WHERE abs(line_units - units_sold) > 0.000001
UNION ALL
SELECT product_id, store_id, yearmonth, 'gap', NULL, NULL
FROM months WHERE previous_month IS NULL AND month > first_month
