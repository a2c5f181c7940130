SELECT CASE WHEN reliability_score >= 0.9 THEN '>0.90' WHEN reliability_score >= 0.8 THEN '0.80–0.90'
            WHEN reliability_score < 0.8 THEN '<0.80' ELSE 'Unknown' END AS reliability_band,
       CASE WHEN round(delay_days, 9) > 2 THEN 'Over_2' WHEN round(delay_days, 9) > 0 THEN 'Up_To_2'
            WHEN delay_days IS NOT NULL THEN 'On_Time' ELSE 'Unknown' END AS delay_band,
       count(*) AS suppliers, avg(fill_rate) AS avg_fill_rate
FROM {{review_year_suppliers}}
GROUP BY ALL
