-- Net passengers rolled up from airport to city, country and grand total.
SELECT arr_ctry, arr_city, arr_port,
       CAST(grouping(arr_ctry) + grouping(arr_city) + grouping(arr_port) AS INTEGER) AS rollup_level,
       CAST(sum(pax) AS BIGINT) AS pax, count(*) AS booking_rows
FROM (SELECT trim(arr_ctry, ' ') AS arr_ctry, trim(arr_city, ' ') AS arr_city, trim(arr_port, ' ') AS arr_port, pax
      FROM distinct_bookings)
GROUP BY ROLLUP (arr_ctry, arr_city, arr_port)
