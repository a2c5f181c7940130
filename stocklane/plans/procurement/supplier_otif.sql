WITH lines AS (
    SELECT supplier_id, po_id, order_year,
           date_id_actualarrival IS NOT NULL
               AND coalesce(coalesce(arrival_day, expected_day) <= DATE '2025-12-31', true) AS has_arrived,
           NOT has_arrived AND coalesce(expected_day < DATE '2025-12-31', false) AS overdue,
           CASE WHEN overdue THEN false
                WHEN has_arrived THEN coalesce(arrival_day <= expected_day, is_late = 0) END AS on_time,
           CASE WHEN overdue THEN false WHEN has_arrived THEN received_qty >= order_qty END AS in_full
    FROM {{dated_order_lines}}
    WHERE supplier_id IS NOT NULL AND coalesce(order_day <= DATE '2025-12-31', true)
), orders AS (
    SELECT supplier_id, min(order_year) AS year, bool_and(has_arrived) AS delivered, bool_or(overdue) AS overdue,
           CASE WHEN bool_or(NOT on_time) THEN false WHEN count(on_time) = count(*) THEN true END AS punctual,
           CASE WHEN bool_or(NOT in_full) THEN false WHEN count(in_full) = count(*) THEN true END AS whole
    FROM lines
    GROUP BY supplier_id, po_id
)
SELECT supplier_id, year,
       count(*) FILTER ((punctual AND whole) IS NULL AND NOT delivered) AS open_orders,
       count(*) FILTER ((punctual AND whole) IS NULL AND delivered) AS unknown_orders,
       count(punctual AND whole) AS judged_orders, count(*) FILTER (overdue) AS overdue_orders,
       avg(punctual::INTEGER) AS on_time_share, avg(whole::INTEGER) AS in_full_share,
       avg((punctual AND whole)::INTEGER) AS otif_share
FROM orders
GROUP BY supplier_id, year
