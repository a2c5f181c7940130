WITH positions AS (
    SELECT product_id, store_id,
           floor(greatest(stock_end, 0) - 6 * greatest(units_sold, 0)) AS surplus,
           floor(greatest(units_sold, 0) - greatest(stock_end, 0)) AS need
    FROM {{monthly_stock}}
    WHERE yearmonth = '202512' AND stock_end IS NOT NULL AND units_sold IS NOT NULL
), givers AS (
    SELECT *, sum(surplus) OVER (PARTITION BY product_id ORDER BY surplus DESC, store_id) AS upto
    FROM positions WHERE surplus > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY product_id ORDER BY need DESC, store_id) AS upto
    FROM positions WHERE need > 0
)
SELECT product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       least(g.upto, t.upto) - greatest(g.upto - g.surplus, t.upto - t.need) AS units
FROM givers g JOIN takers t USING (product_id)
WHERE units > 0
