WITH days AS (
    SELECT date_id FROM {{dates}} WHERE month // 12 = 2025
), figures AS (
    SELECT product_id, units_sold, net_sales, gross_profit FROM {{fact_sales}} JOIN days USING (date_id)
    UNION ALL BY NAME SELECT product_id, return_qty FROM {{fact_returns}} JOIN days ON days.date_id = date_id_return
    UNION ALL BY NAME SELECT product_id, units_shrinkage FROM {{fact_inventory_snapshot}} JOIN days USING (date_id)
    UNION ALL BY NAME
    SELECT product_id, units_moved, units_damaged FROM {{fact_logistics_events}} JOIN days ON date_id = date_id_event
), products AS (
    SELECT product_id, sum(units_sold) AS sold, coalesce(sum(net_sales), 0) - coalesce(sum(gross_profit), 0) AS cost,
           sum(return_qty) AS returned, sum(units_shrinkage) AS shrunk, sum(units_moved) AS moved,
           sum(units_damaged) AS damaged, coalesce(shrunk, 0) + coalesce(damaged, 0) AS lost,
           coalesce(sold, 0) > 0 AND product_id IS NOT NULL AS has_cost
    FROM figures
    GROUP BY product_id
)
SELECT category, coalesce(sum(sold), 0) AS units_sold,
       coalesce(sum(returned), 0) / nullif(units_sold, 0) AS return_rate,
       coalesce(sum(shrunk), 0) / nullif(units_sold, 0) AS shrinkage_rate,
       coalesce(sum(damaged), 0) / nullif(sum(moved), 0) AS damage_rate,
       sum(lost) AS lost_units,
       coalesce(sum(lost * cost / sold) FILTER (has_cost), 0) AS lost_value,
       coalesce(sum(lost) FILTER (NOT has_cost), 0) AS uncosted_units
FROM products LEFT JOIN {{product_labels}} USING (product_id)
GROUP BY category
