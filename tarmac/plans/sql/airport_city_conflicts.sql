-- Arrival airports seen with two or more arrival city values.
SELECT arr_port, count(*) AS city_count, list_sort(list(arr_city)) AS cities
FROM (SELECT DISTINCT arr_port, arr_city FROM valid_bookings WHERE arr_port IS NOT NULL AND arr_city IS NOT NULL)
GROUP BY arr_port HAVING count(*) >= 2
