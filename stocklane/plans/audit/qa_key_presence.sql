WITH pairs AS (
    SELECT 'mart_bridge' AS subject, * FROM {{paired_bridge}}
    UNION ALL SELECT 'mart_supplier_scorecard', * FROM {{paired_scorecard}}
    UNION ALL SELECT 'mart_dc_flows', * FROM {{paired_lanes}}
), counts AS (
    SELECT subject, count(coalesce(mart, rebuilt)) AS n_total,
           count(rebuilt) FILTER (mart IS NULL) AS lost_rows,
           count(mart) FILTER (rebuilt IS NULL) AS extra_rows,
           count(rebuilt) FILTER (list_bool_or(
               [(mart[metric] IS NULL) <> (rebuilt[metric] IS NULL) FOR metric IN map_keys(mart)]
           )) AS one_sided_values
    FROM unnest(['mart_bridge', 'mart_supplier_scorecard', 'mart_dc_flows']) AS marts(subject)
    LEFT JOIN pairs USING (subject)
    GROUP BY subject
)
SELECT check_name, subject, n_bad, n_total,
       n_bad / nullif(n_total, 0) AS share, CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (UNPIVOT counts ON lost_rows, extra_rows, one_sided_values INTO NAME check_name VALUE n_bad)
