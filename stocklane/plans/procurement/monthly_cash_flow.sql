WITH movements(currency_id, yearmonth, sold, invoiced, settled) AS (
    SELECT currency_id, CASE WHEN month IS NOT NULL THEN yearmonth END, coalesce(net_sales, 0), 0, 0
    FROM {{fact_sales}} LEFT JOIN {{dates}} USING (date_id)
    UNION ALL
    SELECT currency_id, strftime(invoice_day, '%Y%m'), 0, coalesce(amount, 0), 0 FROM {{invoice_lines}}
    UNION ALL
    SELECT currency_id, strftime(paid_day, '%Y%m'), 0, 0, coalesce(amount, 0) FROM {{invoice_lines}} WHERE is_paid
)
SELECT currency_id, yearmonth, sum(sold)::DOUBLE AS takings, sum(invoiced)::DOUBLE AS billed,
       sum(settled)::DOUBLE AS paid, sum(sold - settled)::DOUBLE AS net_cash,
       CASE WHEN yearmonth IS NOT NULL THEN
           sum(sum(sold - settled)) OVER (PARTITION BY currency_id ORDER BY yearmonth)
       END::DOUBLE AS cumulative_net_cash,
       CASE WHEN yearmonth IS NOT NULL THEN (
           SELECT coalesce(sum(amount), 0) FROM {{invoice_lines}} i
           WHERE i.currency_id IS NOT DISTINCT FROM m.currency_id AND strftime(invoice_day, '%Y%m') <= m.yearmonth
                 AND coalesce(strftime(paid_day, '%Y%m') > m.yearmonth, true)
       ) END::DOUBLE AS owed_to_suppliers
FROM movements m
GROUP BY currency_id, yearmonth
