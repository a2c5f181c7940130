SELECT yearmonth, count(*) AS active_positions, count(*) FILTER (band = 'Zero') AS zero_positions,
       zero_positions / active_positions AS zero_share
FROM {{banded_positions}}
GROUP BY yearmonth
