SELECT *, coalesce(demand_supply_gap > 0, false) AS overbuy_flag,
       coalesce(demand_supply_gap < 0, false) AS underbuy_flag
FROM (
    SELECT product_id, store_id, yearmonth, category, store_type, abc_class, xyz_class,
           units_replenished_month - units_sold_month AS demand_supply_gap,
           units_replenished_month / nullif(units_sold_month, 0) AS repl_sales_ratio
    FROM {{bridge_with_classes}}
)
