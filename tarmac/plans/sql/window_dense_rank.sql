-- Every 2013 (arr_port, arr_city) with the dense rank of its airport total.
WITH p AS (SELECT arr_port, arr_city, sum(pax) AS pair_pax FROM distinct_bookings WHERE year = 2013 GROUP BY 1, 2),
t AS (SELECT *, sum(pair_pax) OVER (PARTITION BY arr_port) AS cnt_of_pax FROM p)
SELECT arr_port, arr_city, CAST(pair_pax AS BIGINT) AS pair_pax, CAST(cnt_of_pax AS BIGINT) AS cnt_of_pax,
       CAST(dense_rank() OVER (ORDER BY cnt_of_pax DESC NULLS LAST) AS INTEGER) AS rnk
FROM t
