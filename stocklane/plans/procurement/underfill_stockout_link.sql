SELECT supplier_id, count(*) FILTER (short) AS short_lines, count(*) FILTER (NOT short) AS full_lines,
       count(*) FILTER (short AND stockout) AS short_stockouts,
       count(*) FILTER (NOT short AND stockout) AS full_stockouts,
       short_stockouts / nullif(short_lines, 0) AS short_stockout_share,
       full_stockouts / nullif(full_lines, 0) AS full_stockout_share
FROM (
    SELECT supplier_id, received_qty < order_qty AS short,
           EXISTS (SELECT 1 FROM {{monthly_stock}} s
                   WHERE s.product_id = l.product_id AND s.store_id = l.store_id AND s.stock_end <= 0
                         AND s.month - l.arrival_month IN (0, 1)) AS stockout
    FROM {{dated_order_lines}} l
    WHERE arrival_month // 12 = 2025 AND supplier_id || product_id || store_id IS NOT NULL
)
WHERE short IS NOT NULL
GROUP BY supplier_id
