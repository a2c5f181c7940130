SELECT key_1 AS store_type, row_count, avg_gap, overbuy_pct, underbuy_pct, ratio_avg
FROM {{demand_supply_diagnostics}} WHERE report = 'by_store_type'
