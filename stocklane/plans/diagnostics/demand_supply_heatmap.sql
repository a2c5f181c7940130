SELECT key_1 AS category, key_2 AS store_type, avg_gap, overbuy_pct, underbuy_pct
FROM {{demand_supply_diagnostics}} WHERE report = 'heatmap'
