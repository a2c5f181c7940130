SELECT yearmonth, count(*) AS active_positions,
       count(*) FILTER (band IN ('Overstock', 'No_Demand')) AS overstock_positions,
       overstock_positions / active_positions AS overstock_share
FROM {{banded_positions}}
GROUP BY yearmonth
