SELECT yearmonth, sum(ordered) AS units_ordered, sum(short) AS underfill_units,
       underfill_units / nullif(units_ordered, 0) AS underfill_share
FROM {{underfilled_receipts}}
GROUP BY yearmonth
