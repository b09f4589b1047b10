-- Trimmed booked routes that come from two or more raw spellings.
SELECT trim(dep_port, ' ') AS dep_trim, trim(arr_port, ' ') AS arr_trim, count(*) AS variants
FROM booked_routes WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
