SELECT 'metric_diff' AS check_name, metric AS subject,
       count(*) FILTER (abs(mart[metric] - rebuilt[metric]) > 0.000001) AS n_bad, count(mart) AS n_total,
       n_bad / nullif(n_total, 0) AS share, CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM unnest(['events_count', 'units_moved_total', 'damage_loss_total', 'transit_days_avg', 'late_share'])
    AS metrics(metric)
LEFT JOIN {{paired_lanes}} ON true
GROUP BY metric
