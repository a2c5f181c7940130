SELECT l.*, ordered.day AS order_day, ordered.year AS order_year, expected.day AS expected_day,
       expected.year AS expected_year, arrived.day AS arrival_day, arrived.month AS arrival_month
FROM {{current_order_lines}} l
LEFT JOIN {{dates}} ordered ON ordered.date_id = date_id_po
LEFT JOIN {{dates}} expected ON expected.date_id = date_id_expectedarrival
LEFT JOIN {{dates}} arrived ON arrived.date_id = date_id_actualarrival
