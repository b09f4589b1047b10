-- The first 50 rows of the 2013 arrival-airport ranking in report order.
WITH yr AS (SELECT * FROM distinct_bookings WHERE year = 2013),
tot AS (SELECT arr_port, sum(pax) AS cnt FROM yr GROUP BY arr_port),
rk AS (SELECT arr_port, cnt, dense_rank() OVER (ORDER BY cnt DESC NULLS LAST) AS rnk FROM tot),
rows AS (SELECT DISTINCT yr.arr_port, yr.arr_city, CAST(rk.cnt AS BIGINT) AS cnt_of_pax, CAST(rk.rnk AS INTEGER) AS rnk
         FROM yr JOIN rk ON yr.arr_port IS NOT DISTINCT FROM rk.arr_port WHERE rk.rnk <= 10)
SELECT * FROM rows ORDER BY rnk, arr_port ASC NULLS FIRST, arr_city ASC NULLS FIRST LIMIT 50
