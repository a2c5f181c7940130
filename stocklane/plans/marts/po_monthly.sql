SELECT product_id, store_id, computed_month AS yearmonth,
       coalesce(sum(order_qty), 0) AS po_qty_ordered_month,
       coalesce(sum(received_qty), 0) AS po_qty_received_month,
       avg(lead_time_days_actual) AS po_lt_actual_avg
FROM {{fact_purchase_orders}} LEFT JOIN {{calendar}} ON date_id = date_id_actualarrival
GROUP BY product_id, store_id, computed_month
