-- Each substitution at least halves the error, so sixty leave none that a double can hold.
WITH RECURSIVE arrivals AS (
    SELECT product_id, from_store_id, to_store_id, is_late FROM {{dated_shipments}}
    WHERE year = 2025 AND product_id IS NOT NULL AND to_store_id IS NOT NULL AND is_late IS NOT NULL
), estimates(step, product_id, store_id, inbound_events, direct_late_share, exposure) AS (
    SELECT 0, product_id, to_store_id, count(*), avg(is_late), 0::DOUBLE
    FROM arrivals GROUP BY product_id, to_store_id
    UNION ALL
    SELECT own.step + 1, a.product_id, a.to_store_id, count(*), avg(is_late),
           avg(CASE WHEN is_late = 1 THEN 1 ELSE 0.5 * coalesce(origin.exposure, 0) END)
    FROM estimates own
    JOIN arrivals a ON a.product_id = own.product_id AND a.to_store_id = own.store_id
    LEFT JOIN estimates origin ON origin.product_id = a.product_id AND origin.store_id = a.from_store_id
    WHERE own.step < 60
    GROUP BY own.step, a.product_id, a.to_store_id
)
SELECT * EXCLUDE (step) FROM estimates WHERE step = 60
