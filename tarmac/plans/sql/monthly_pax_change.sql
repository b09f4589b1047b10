-- Month-over-month change of net passengers per trimmed arrival airport.
WITH m AS (SELECT trim(arr_port, ' ') AS arr_port, year, month, CAST(sum(pax) AS BIGINT) AS pax
           FROM distinct_bookings
           WHERE year IS NOT NULL AND month IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.arr_port, a.year, a.month, a.pax, b.pax AS prev_pax, a.pax - b.pax AS pax_change
FROM m AS a LEFT JOIN m AS b
  ON b.arr_port = a.arr_port
 AND b.year = CASE WHEN a.month = 1 THEN a.year - 1 ELSE a.year END
 AND b.month = CASE WHEN a.month = 1 THEN 12 ELSE a.month - 1 END
