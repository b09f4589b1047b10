-- Each 2013 (arr_port, arr_city) with its airport's passenger total.
WITH p AS (SELECT arr_port, arr_city, sum(pax) AS pair_pax FROM distinct_bookings WHERE year = 2013 GROUP BY 1, 2)
SELECT arr_port, arr_city, CAST(pair_pax AS BIGINT) AS pair_pax,
       CAST(sum(pair_pax) OVER (PARTITION BY arr_port) AS BIGINT) AS cnt_of_pax
FROM p
