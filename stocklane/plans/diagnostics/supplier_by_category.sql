SELECT group_value AS supplier_category, * EXCLUDE (report, group_value)
FROM {{supplier_diagnostics}} WHERE report = 'by_category'
