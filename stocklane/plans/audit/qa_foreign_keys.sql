SELECT 'foreign_key' AS check_name, subject, count(*) FILTER (is_orphan) AS n_bad, count(value) AS n_total,
       n_bad / nullif(n_total, 0) AS share, CASE WHEN n_bad > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM {{foreign_key_counts}}
GROUP BY subject
