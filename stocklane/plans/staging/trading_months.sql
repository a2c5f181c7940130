-- Every month of trade.
SELECT strftime(first_day, '%Y%m') AS yearmonth,
       year(first_day) * 12 + month(first_day) - 1 AS month,
       last_day(first_day) AS last_day
FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) AS months(first_day)
