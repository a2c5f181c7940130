SELECT supplier_id, currency_id, count(*) AS open_lines, coalesce(sum(amount), 0)::DOUBLE AS amount_open,
       coalesce(sum(amount) FILTER (overdue <= 0), 0)::DOUBLE AS not_due,
       coalesce(sum(amount) FILTER (overdue BETWEEN 1 AND 30), 0)::DOUBLE AS due_1_30,
       coalesce(sum(amount) FILTER (overdue BETWEEN 31 AND 90), 0)::DOUBLE AS due_31_90,
       coalesce(sum(amount) FILTER (overdue > 90), 0)::DOUBLE AS due_over_90,
       coalesce(sum(amount) FILTER (overdue IS NULL), 0)::DOUBLE AS due_unknown
FROM (SELECT *, DATE '2025-12-31' - due_day AS overdue FROM {{invoice_lines}})
WHERE invoice_day <= DATE '2025-12-31' AND NOT coalesce(paid_day <= DATE '2025-12-31', false)
GROUP BY supplier_id, currency_id
