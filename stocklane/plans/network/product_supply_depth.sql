WITH RECURSIVE legs AS (
    SELECT DISTINCT product_id, from_store_id, to_store_id FROM {{fact_logistics_events}}
    WHERE product_id IS NOT NULL AND to_store_id IS NOT NULL
), reached(product_id, store_id, supply_depth) USING KEY (product_id, store_id) AS (
    SELECT product_id, to_store_id, 1 FROM legs WHERE from_store_id IS NULL
    UNION ALL
    SELECT DISTINCT l.product_id, l.to_store_id, r.supply_depth + 1
    FROM reached r JOIN legs l ON l.product_id = r.product_id AND l.from_store_id = r.store_id
    ANTI JOIN recurring.reached known ON known.product_id = l.product_id AND known.store_id = l.to_store_id
)
SELECT product_id, store_id, supply_depth
FROM (SELECT DISTINCT product_id, unnest([from_store_id, to_store_id]) AS store_id FROM legs)
LEFT JOIN reached USING (product_id, store_id)
WHERE store_id IS NOT NULL
