-- Per year, arrival airports by passengers, ten best distinct totals with ties.
WITH yr AS (SELECT * FROM distinct_bookings WHERE year IS NOT NULL),
tot AS (SELECT year, arr_port, sum(pax) AS cnt FROM yr GROUP BY year, arr_port),
rk AS (SELECT year, arr_port, cnt, dense_rank() OVER (PARTITION BY year ORDER BY cnt DESC NULLS LAST) AS rnk FROM tot)
SELECT DISTINCT CAST(yr.year AS INTEGER) AS year, yr.arr_port, yr.arr_city, CAST(rk.cnt AS BIGINT) AS cnt_of_pax,
       CAST(rk.rnk AS INTEGER) AS rnk
FROM yr JOIN rk ON yr.year = rk.year AND yr.arr_port IS NOT DISTINCT FROM rk.arr_port
WHERE rk.rnk <= 10
