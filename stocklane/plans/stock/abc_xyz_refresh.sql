WITH products AS (
    SELECT product_id, coalesce(sum(net_sales), 0) AS revenue FROM {{review_year_sales}} GROUP BY product_id
), variation AS (
    SELECT product_id, CASE WHEN avg(units) > 0 THEN stddev_pop(units) / avg(units) END AS demand_cv
    FROM (SELECT product_id, coalesce(sum(units_sold), 0) AS units
          FROM (SELECT product_id, unnest(range(2025 * 12, 2026 * 12)) AS month FROM products)
          LEFT JOIN {{review_year_sales}} USING (product_id, month)
          GROUP BY product_id, month)
    GROUP BY product_id
), ranked AS (
    SELECT product_id, sum(revenue) OVER (ORDER BY revenue DESC, product_id) - revenue AS ahead,
           sum(revenue) OVER () AS overall
    FROM products WHERE revenue > 0
)
SELECT product_id, revenue::DOUBLE AS net_sales,
       CASE WHEN ahead * 100 < overall * 80 THEN 'A' WHEN ahead * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class,
       demand_cv,
       CASE WHEN round(demand_cv, 9) <= 0.5 THEN 'X' WHEN round(demand_cv, 9) <= 1 THEN 'Y'
            ELSE 'Z' END AS xyz_class,
       abc_class IS DISTINCT FROM planned_abc OR xyz_class IS DISTINCT FROM planned_xyz AS label_changed
FROM products JOIN variation USING (product_id)
LEFT JOIN ranked USING (product_id)
LEFT JOIN {{product_labels}} USING (product_id)
