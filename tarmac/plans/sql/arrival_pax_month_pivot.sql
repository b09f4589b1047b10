-- One row per trimmed arrival airport with the twelve monthly 2013 totals.
SELECT trim(arr_port, ' ') AS arr_port,
       CAST(sum(pax) FILTER (WHERE month = 1) AS BIGINT) AS m01,
       CAST(sum(pax) FILTER (WHERE month = 2) AS BIGINT) AS m02,
       CAST(sum(pax) FILTER (WHERE month = 3) AS BIGINT) AS m03,
       CAST(sum(pax) FILTER (WHERE month = 4) AS BIGINT) AS m04,
       CAST(sum(pax) FILTER (WHERE month = 5) AS BIGINT) AS m05,
       CAST(sum(pax) FILTER (WHERE month = 6) AS BIGINT) AS m06,
       CAST(sum(pax) FILTER (WHERE month = 7) AS BIGINT) AS m07,
       CAST(sum(pax) FILTER (WHERE month = 8) AS BIGINT) AS m08,
       CAST(sum(pax) FILTER (WHERE month = 9) AS BIGINT) AS m09,
       CAST(sum(pax) FILTER (WHERE month = 10) AS BIGINT) AS m10,
       CAST(sum(pax) FILTER (WHERE month = 11) AS BIGINT) AS m11,
       CAST(sum(pax) FILTER (WHERE month = 12) AS BIGINT) AS m12
FROM distinct_bookings
WHERE year = 2013 AND arr_port IS NOT NULL
GROUP BY 1
