SELECT *, positions / sum(positions) OVER () AS position_share,
       stock_units / nullif(sum(stock_units) OVER (), 0) AS stock_share
FROM (SELECT band, count(*) AS positions, coalesce(sum(stock_end), 0) AS stock_units
      FROM {{banded_positions}} GROUP BY band)
