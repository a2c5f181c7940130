WITH RECURSIVE lanes AS (
    SELECT from_store_id, to_store_id, avg(transit_days_actual) AS days
    FROM {{dated_shipments}}
    WHERE year = 2025 AND transit_days_actual > 0 AND from_store_id <> to_store_id
          AND from_store_id IN (SELECT store_id FROM {{dim_store}})
          AND to_store_id IN (SELECT store_id FROM {{dim_store}})
    GROUP BY from_store_id, to_store_id
), routes(dc_id, store_id, fastest_days, fewest_legs) USING KEY (dc_id, store_id) AS (
    SELECT store_id, store_id, 0::DOUBLE, 0 FROM {{centres}}
    UNION ALL
    SELECT r.dc_id, to_store_id, min(r.fastest_days + days),
           least(min(r.fewest_legs + 1), min(known.fewest_legs))
    FROM routes r JOIN lanes ON from_store_id = r.store_id
    LEFT JOIN recurring.routes known ON known.dc_id = r.dc_id AND known.store_id = to_store_id
    WHERE known.fastest_days IS NULL OR r.fastest_days + days < known.fastest_days
    GROUP BY r.dc_id, to_store_id
)
SELECT routes.*, days AS direct_days
FROM routes LEFT JOIN lanes ON from_store_id = dc_id AND to_store_id = store_id
WHERE dc_id <> store_id
