SELECT supplier_id, m.yearmonth, count(DISTINCT po_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(order_qty), 0) AS units_ordered, coalesce(sum(received_qty), 0) AS units_received,
       units_received / nullif(units_ordered, 0) AS fill_rate, avg(is_late) AS late_share
FROM {{fact_purchase_orders}}
JOIN {{dates}} d ON date_id = date_id_po
JOIN {{trading_months}} m ON d.month BETWEEN m.month - 11 AND m.month
WHERE supplier_id IS NOT NULL
GROUP BY supplier_id, m.yearmonth
