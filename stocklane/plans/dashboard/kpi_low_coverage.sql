SELECT yearmonth, count(*) AS active_positions, count(*) FILTER (band = 'Low') AS low_positions,
       low_positions / active_positions AS low_share
FROM {{banded_positions}}
GROUP BY yearmonth
