WITH sent AS (
    SELECT * FROM {{dated_shipments}} JOIN {{centres}} ON store_id = from_store_id WHERE month IS NOT NULL
), inflow AS (
    SELECT store_id, yearmonth, sum(units_moved) AS units
    FROM {{dated_shipments}} JOIN {{centres}} ON store_id = to_store_id
    WHERE month IS NOT NULL
    GROUP BY store_id, yearmonth
), outflow AS (
    SELECT store_id, yearmonth, sum(units_moved) AS units, count(*) AS events,
           sum(is_late) / count(is_late) AS late_share_out
    FROM sent GROUP BY store_id, yearmonth
)
SELECT store_id, yearmonth, coalesce(inflow.units, 0) AS units_in, coalesce(outflow.units, 0) AS units_out,
       coalesce(events, 0) AS events_out, late_share_out, network_late_share,
       coalesce(late_share_out > network_late_share, false) AS is_bottleneck
FROM inflow FULL JOIN outflow USING (store_id, yearmonth)
LEFT JOIN (SELECT yearmonth, sum(is_late) / count(is_late) AS network_late_share FROM sent GROUP BY yearmonth)
    USING (yearmonth)
