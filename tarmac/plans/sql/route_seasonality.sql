-- Each month's share of a trimmed route's passengers of the year.
WITH m AS (SELECT trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port, year, month, CAST(coalesce(sum(pax), 0) AS BIGINT) AS pax
           FROM distinct_bookings WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND dep_port IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2, 3, 4),
y AS (SELECT *, CAST(sum(pax) OVER (PARTITION BY dep_port, arr_port, year) AS BIGINT) AS year_pax FROM m)
SELECT *, CASE WHEN year_pax > 0 THEN pax / year_pax END AS share FROM y
