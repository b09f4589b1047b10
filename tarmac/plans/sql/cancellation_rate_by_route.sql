-- Booked and cancelled passengers per trimmed route and their ratio.
SELECT dep_port, arr_port, booked_pax, cancelled_pax,
       CASE WHEN booked_pax > 0 THEN cancelled_pax / booked_pax END AS rate
FROM (SELECT trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port,
             CAST(coalesce(sum(pax) FILTER (WHERE pax > 0), 0) AS BIGINT) AS booked_pax,
             CAST(coalesce(sum(-pax) FILTER (WHERE pax < 0), 0) AS BIGINT) AS cancelled_pax
      FROM distinct_bookings WHERE dep_port IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2)
