SELECT *, CASE WHEN report <> 'heatmap'
               THEN rank() OVER (PARTITION BY report ORDER BY row_count DESC) END::INTEGER AS size_rank
FROM (
    SELECT report, key_1, key_2,
           CASE WHEN report <> 'heatmap' THEN count(*) END AS row_count,
           avg(demand_supply_gap) AS avg_gap,
           avg(overbuy_flag::INTEGER) AS overbuy_pct,
           avg(underbuy_flag::INTEGER) AS underbuy_pct,
           CASE WHEN report <> 'heatmap' THEN avg(repl_sales_ratio) END AS ratio_avg
    FROM (
        SELECT 'by_category' AS report, category AS key_1, NULL::VARCHAR AS key_2, * FROM {{bridge_gaps}}
        UNION ALL SELECT 'by_store_type', store_type, NULL, * FROM {{bridge_gaps}}
        UNION ALL SELECT 'abcxyz', abc_class, xyz_class, * FROM {{bridge_gaps}}
        UNION ALL SELECT 'heatmap', category, store_type, * FROM {{bridge_gaps}}
    )
    GROUP BY report, key_1, key_2
)
