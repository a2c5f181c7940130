WITH billed AS (
    SELECT po_id, po_line_id, l.supplier_id, product_id, currency_id, received_qty,
           CASE WHEN received_qty IS NOT NULL THEN received_qty
                WHEN date_id_actualarrival IS NULL THEN 0 ELSE order_qty END AS units,
           sum(amount)::DOUBLE AS billed_amount,
           CASE WHEN units > 0 THEN round((billed_amount / units)::DECIMAL(36, 6), 2)::DOUBLE END AS price
    FROM {{current_order_lines}} l JOIN {{invoice_lines}} USING (po_id, po_line_id, currency_id)
    GROUP BY po_id, po_line_id, l.supplier_id, product_id, currency_id, received_qty, date_id_actualarrival, order_qty
    HAVING sum(amount) > 0
), usual AS (
    SELECT supplier_id, product_id, currency_id, price AS usual_price
    FROM billed
    WHERE received_qty > 0
    GROUP BY supplier_id, product_id, currency_id, price
    QUALIFY 1 = row_number() OVER (PARTITION BY supplier_id, product_id, currency_id ORDER BY count(*) DESC, price)
)
SELECT po_id, po_line_id, supplier_id, product_id, currency_id, received_qty, billed_amount, usual_price,
       billed_amount - CASE WHEN units > 0 THEN units * usual_price ELSE 0 END AS excess_amount
FROM billed LEFT JOIN usual USING (supplier_id, product_id, currency_id)
WHERE units <= 0 OR price > usual_price * 1.05
