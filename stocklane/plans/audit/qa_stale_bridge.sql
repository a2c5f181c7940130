WITH dated AS (
    SELECT v.*, computed_month AS yearmonth, epoch(loaded_at) < epoch(TIMESTAMP '2026-01-01') AS early
    FROM {{bridge_values}} v LEFT JOIN {{calendar}} USING (date_id)
), metrics AS (
    SELECT product_id, store_id, yearmonth, metric,
           CASE WHEN metric = 'stock_end_month' THEN max(quantity)
                ELSE coalesce(sum(quantity), sum(amount)::DOUBLE, 0) END AS today,
           CASE WHEN metric = 'stock_end_month' THEN max(quantity) FILTER (early)
                WHEN bool_or(early)
                THEN coalesce(sum(quantity) FILTER (early), (sum(amount) FILTER (early))::DOUBLE, 0)
           END AS published
    FROM dated
    GROUP BY product_id, store_id, yearmonth, metric
), keys AS (
    SELECT yearmonth,
           max(today) FILTER (metric = 'units_sold_month') AS sold_today,
           max(published) FILTER (metric = 'units_sold_month') AS sold_published,
           bool_or((today IS NULL) <> (published IS NULL) OR abs(today - published) > 0.000001) AS changed
    FROM metrics
    GROUP BY product_id, store_id, yearmonth
)
SELECT yearmonth, count(*) AS n_keys, count(*) - count(sold_published) AS n_absent,
       count(sold_published) FILTER (changed) AS n_changed,
       sum(sold_today) - coalesce(sum(sold_published), 0) AS units_sold_drift,
       CASE WHEN n_absent + n_changed > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM keys
WHERE sold_today IS NOT NULL
GROUP BY yearmonth
