WITH terms(kind, grace_days, daily_rate, late_cap, short_tolerance, short_rate) AS (
    VALUES ('framework', 1, 0.005, 0.10, 0.02, 0.15), ('annual', 2, 0.005, 0.08, 0.05, 0.10),
           ('spot', 3, 0.0025, 0.05, 0.05, 0.05)
), timed AS (
    SELECT *, DATE '2025-12-31' - expected_day AS days_overdue,
           coalesce(arrival_day - expected_day, lead_time_days_actual - lead_time_days_planned) AS final_delay,
           date_id_actualarrival IS NOT NULL AND coalesce(
               arrival_day <= DATE '2025-12-31', coalesce(final_delay, 0) <= days_overdue,
               lead_time_days_actual <= DATE '2025-12-31' - order_day, false) AS has_arrived
    FROM {{dated_order_lines}}
), settled AS (
    SELECT supplier_id, contract_type, currency_id, product_id, expected_year AS year, order_qty,
           CASE WHEN lower(trim(contract_type)) IN ('framework', 'annual') THEN lower(trim(contract_type))
                ELSE 'spot' END AS kind,
           CASE WHEN has_arrived THEN received_qty WHEN days_overdue > 90 THEN 0 ELSE order_qty END AS units,
           CASE WHEN units < 0 THEN 0 ELSE units END AS delivered,
           CASE WHEN has_arrived THEN final_delay ELSE days_overdue END AS days_late,
           CASE WHEN has_arrived AND amount > 0 AND delivered > 0 THEN amount END AS billed
    FROM timed
    LEFT JOIN (SELECT supplier_id, min(contract_type) AS contract_type FROM {{dim_supplier}} GROUP BY ALL)
        USING (supplier_id)
    LEFT JOIN (SELECT po_id, po_line_id, currency_id, sum(amount) AS amount FROM {{invoice_lines}}
               WHERE invoice_day <= DATE '2025-12-31' GROUP BY ALL) USING (po_id, po_line_id, currency_id)
    WHERE supplier_id IS NOT NULL
          AND CASE WHEN has_arrived THEN coalesce(days_overdue >= 0, true) ELSE days_overdue > 0 END
), assessed AS (
    SELECT *,
           greatest(delivered, 0) * least(greatest((days_late - grace_days) * daily_rate, 0), late_cap) AS late,
           greatest(round(order_qty * (1 - short_tolerance) - delivered, 6), 0) AS short,
           coalesce(billed / delivered, CASE WHEN product_id IS NOT NULL THEN
               sum(billed) OVER product / sum(delivered) FILTER (billed IS NOT NULL) OVER product END) AS price
    FROM settled JOIN terms USING (kind)
    WINDOW product AS (PARTITION BY supplier_id, currency_id, product_id)
), owed AS (
    SELECT supplier_id, contract_type, currency_id, year, count(*) AS lines,
           count(*) FILTER (late > 0) AS late_lines, count(*) FILTER (short > 0) AS short_lines,
           sum(short) AS short_units, count(*) FILTER (price IS NULL AND late + short > 0) AS unpriced_lines,
           coalesce(sum(billed), 0)::DOUBLE AS billed_amount,
           round(coalesce(sum(late * price), 0)::DECIMAL(36, 6), 2) AS for_late,
           round(coalesce(sum(short * short_rate * price), 0)::DECIMAL(36, 6), 2) AS for_short
    FROM assessed
    GROUP BY supplier_id, contract_type, currency_id, year
)
SELECT * EXCLUDE (for_late, for_short), for_late::DOUBLE AS late_penalty, for_short::DOUBLE AS short_penalty,
       (for_late + for_short)::DOUBLE AS total_penalty
FROM owed
