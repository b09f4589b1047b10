-- Each carrier's net passengers on each trimmed route and its share.
WITH c AS (SELECT trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port, carrier,
                  CAST(coalesce(sum(pax), 0) AS BIGINT) AS pax
           FROM distinct_bookings WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2, 3)
SELECT dep_port, arr_port, carrier, pax, route_pax,
       CASE WHEN route_pax > 0 THEN pax / route_pax END AS share
FROM (SELECT *, CAST(sum(pax) OVER (PARTITION BY dep_port, arr_port) AS BIGINT) AS route_pax FROM c)
