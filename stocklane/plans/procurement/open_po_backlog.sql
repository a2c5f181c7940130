SELECT supplier_id, yearmonth, count(*) AS open_lines,
       count(*) FILTER (expected_day < m.last_day) AS overdue_lines,
       coalesce(sum(order_qty), 0) AS open_units,
       coalesce(sum(order_qty) FILTER (expected_day < m.last_day), 0) AS overdue_units,
       max(m.last_day - order_day)::INTEGER AS oldest_age_days
FROM {{dated_order_lines}}
JOIN {{trading_months}} m
    ON order_day <= m.last_day AND (date_id_actualarrival IS NULL OR arrival_day > m.last_day)
GROUP BY supplier_id, yearmonth
