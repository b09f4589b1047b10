-- Monthly net passengers per trimmed arrival airport with a running total.
WITH m AS (SELECT trim(arr_port, ' ') AS arr_port, year, month, CAST(sum(pax) AS BIGINT) AS pax
           FROM distinct_bookings
           WHERE year IS NOT NULL AND month IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2, 3)
SELECT arr_port, year, month, pax,
       CAST(coalesce(sum(pax) OVER (PARTITION BY arr_port ORDER BY year, month
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_pax
FROM m
