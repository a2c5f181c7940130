-- One row per date key. month counts months from the year 0, and is null unless yearmonth is valid.
SELECT *, CASE WHEN regexp_full_match(yearmonth, '[0-9]{4}(0[1-9]|1[0-2])')
               THEN yearmonth[:4]::INTEGER * 12 + yearmonth[5:]::INTEGER - 1 END AS month
FROM (SELECT date_id, min(day) AS day, min(year) AS year, min(yearmonth) AS yearmonth
      FROM {{calendar}} GROUP BY date_id)
