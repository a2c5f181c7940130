SELECT date_id, day AS calendar_day, year, yearmonth, count(*) AS n_rows,
       count(*) FILTER (stored_month IS DISTINCT FROM yearmonth) AS n_corrected
FROM {{calendar}}
GROUP BY date_id, day, year, yearmonth
