SELECT category, count(*) AS active_positions,
       avg((band = 'Zero')::INTEGER) AS zero_share,
       avg((band = 'Low')::INTEGER) AS low_share,
       avg((band IN ('Overstock', 'No_Demand'))::INTEGER) AS overstock_share
FROM {{banded_positions}}
GROUP BY category
