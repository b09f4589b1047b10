-- Booked legs: distinct trimmed pairs with both sides non-NULL and non-empty.
SELECT DISTINCT dep_port AS src, arr_port AS dst FROM booked_routes_trimmed
WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL AND dep_port <> '' AND arr_port <> ''
