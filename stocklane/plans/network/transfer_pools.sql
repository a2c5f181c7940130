WITH RECURSIVE links AS (
    SELECT DISTINCT product_id, unnest([from_store_id, to_store_id]) AS store_id,
           unnest([to_store_id, from_store_id]) AS other_id
    FROM {{classified_shipments}}
    WHERE flow_type = 'Store_to_Store' AND product_id IS NOT NULL AND from_store_id <> to_store_id
), linked AS (
    SELECT * FROM links
    UNION
    SELECT a.product_id, a.store_id, b.other_id
    FROM linked a JOIN links b ON b.product_id = a.product_id AND b.store_id = a.other_id
)
SELECT product_id, store_id, min(other_id) AS pool_id, count(*) AS pool_size
FROM linked
GROUP BY product_id, store_id
