-- The calendar row for row, with each reading of its month.
SELECT *, coalesce(computed_month, stored_month) AS yearmonth
FROM (
    SELECT date_id, day, year, stored_month,
           year::VARCHAR || CASE WHEN number BETWEEN 0 AND 9 THEN '0' ELSE '' END || number AS computed_month
    FROM (
        SELECT date_id,
               CASE WHEN regexp_full_match(calendar_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND calendar_date >= '0001' THEN TRY_CAST(calendar_date AS DATE) END AS day,
               TRY_CAST(trunc(calendar_year) AS INTEGER) AS year,
               TRY_CAST(trunc(monthnumber) AS INTEGER) AS number,
               yearmonth AS stored_month
        FROM {{dim_date}}
    )
)
