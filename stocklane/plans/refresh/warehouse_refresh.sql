WITH outputs(output_name, stage, row_count) AS (
    SELECT 'mart_inventory_monthly', 'build', count(*) FROM {{mart_inventory_monthly}}
    UNION ALL SELECT 'mart_bridge_sales_inventory_po', 'build', count(*) FROM {{mart_bridge}}
    UNION ALL SELECT 'mart_supplier_scorecard', 'build', count(*) FROM {{mart_supplier_scorecard}}
    UNION ALL SELECT 'mart_dc_flows', 'build', count(*) FROM {{mart_dc_flows}}
    UNION ALL SELECT 'dc_flows_summary', 'build', count(*) FROM {{dc_flows_summary}}
    UNION ALL SELECT 'dc_flows_dc_to_store', 'build', count(*) FROM {{dc_to_store_flows}}
    UNION ALL SELECT 'qa_report', 'audit', count(*) FROM {{qa_report}}
    UNION ALL SELECT 'demand_supply_by_category', 'diagnose', count(*) FROM {{demand_supply_by_category}}
    UNION ALL SELECT 'demand_supply_by_store_type', 'diagnose', count(*) FROM {{demand_supply_by_store_type}}
    UNION ALL SELECT 'demand_supply_abcxyz', 'diagnose', count(*) FROM {{demand_supply_abcxyz}}
    UNION ALL SELECT 'demand_supply_heatmap', 'diagnose', count(*) FROM {{demand_supply_heatmap}}
    UNION ALL SELECT 'supplier_overall_summary', 'diagnose', count(*) FROM {{supplier_overall_summary}}
    UNION ALL SELECT 'supplier_overall_extra_kpi', 'diagnose', count(*) FROM {{supplier_overall_extra_kpi}}
    UNION ALL SELECT 'supplier_by_region', 'diagnose', count(*) FROM {{supplier_by_region}}
    UNION ALL SELECT 'supplier_by_category', 'diagnose', count(*) FROM {{supplier_by_category}}
    UNION ALL
    SELECT 'supplier_by_reliability_band', 'diagnose', count(*) FROM {{supplier_by_reliability_band}}
)
SELECT *, (SELECT status = 'PASS' FROM {{qa_report}} WHERE stage = 6) AS audit_passed FROM outputs
