SELECT group_value AS region, * EXCLUDE (report, group_value)
FROM {{supplier_diagnostics}} WHERE report = 'by_region'
