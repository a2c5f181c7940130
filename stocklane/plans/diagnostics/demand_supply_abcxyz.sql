SELECT key_1 AS abc_class, key_2 AS xyz_class, row_count, avg_gap, overbuy_pct, underbuy_pct, ratio_avg
FROM {{demand_supply_diagnostics}} WHERE report = 'abcxyz'
