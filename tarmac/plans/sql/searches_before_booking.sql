-- The searches of each booking's office on its route in the 30 days before.
WITH b AS (SELECT rloc, pos_oid, trim(dep_port, ' ') AS dep_port, trim(arr_port, ' ') AS arr_port, CAST(min(act_date) AS DATE) AS booked_on
           FROM valid_bookings WHERE pax > 0 AND act_date IS NOT NULL AND rloc IS NOT NULL AND pos_oid IS NOT NULL
           AND dep_port IS NOT NULL AND arr_port IS NOT NULL GROUP BY 1, 2, 3, 4),
s AS (SELECT OfficeID, trim(Origin, ' ') AS o, trim(Destination, ' ') AS d, CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS day, CAST("Time" AS TIME) AS moment
      FROM clean_searches WHERE "Time" IS NOT NULL)
SELECT rloc, pos_oid, dep_port, arr_port, booked_on, count(s.day) AS searches, max(s.day + s.moment) AS last_search_at
FROM b LEFT JOIN s ON s.OfficeID = pos_oid AND s.o = dep_port AND s.d = arr_port AND s.day <= booked_on AND s.day >= booked_on - 30
GROUP BY 1, 2, 3, 4, 5
