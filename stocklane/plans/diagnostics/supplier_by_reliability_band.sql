SELECT group_value AS reliability_band, * EXCLUDE (report, group_value)
FROM {{supplier_diagnostics}} WHERE report = 'by_reliability_band'
