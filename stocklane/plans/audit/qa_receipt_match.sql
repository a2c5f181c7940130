WITH figures(product_id, store_id, yearmonth, received, delivered, booked) AS (
    SELECT product_id, store_id, yearmonth, received_qty, 0, 0
    FROM {{current_order_lines}} LEFT JOIN {{dates}} ON date_id = date_id_actualarrival
    WHERE date_id_actualarrival IS NOT NULL
    UNION ALL
    SELECT product_id, to_store_id, yearmonth, 0, units_moved, 0
    FROM {{fact_logistics_events}} LEFT JOIN {{dates}} ON date_id = date_id_event
    QUALIFY event_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY product_id, to_store_id, yearmonth, event_id ORDER BY units_moved DESC NULLS LAST)
    UNION ALL
    SELECT product_id, store_id, yearmonth, 0, 0, max(units_replenished)
    FROM {{fact_inventory_snapshot}} LEFT JOIN {{dates}} USING (date_id)
    GROUP BY product_id, store_id, yearmonth
), totals AS (
    SELECT product_id, store_id, yearmonth, coalesce(sum(received), 0) AS units_received,
           coalesce(sum(delivered), 0) AS units_delivered, coalesce(sum(booked), 0) AS units_booked
    FROM figures
    ANTI JOIN (SELECT store_id FROM {{dim_store}} GROUP BY store_id
               HAVING min(is_dc) = 1 AND min(is_store) IS DISTINCT FROM 1) USING (store_id)
    GROUP BY product_id, store_id, yearmonth
)
SELECT *, greatest(units_received, units_delivered, units_booked)
          - least(units_received, units_delivered, units_booked) AS spread
FROM totals
WHERE spread > 0.000001
