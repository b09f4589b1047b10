-- Searches of each office that a booking on the same route followed within 30 days.
WITH b AS (SELECT DISTINCT pos_oid, trim(dep_port, ' ') AS o, trim(arr_port, ' ') AS d, CAST(act_date AS DATE) AS day
           FROM valid_bookings WHERE pax > 0),
s AS (SELECT OfficeID, trim(Origin, ' ') AS o, trim(Destination, ' ') AS d, CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS day
      FROM clean_searches WHERE OfficeID IS NOT NULL),
h AS (SELECT OfficeID, EXISTS (SELECT 1 FROM b WHERE b.pos_oid = s.OfficeID AND b.o = s.o AND b.d = s.d
                               AND b.day >= s.day AND b.day <= s.day + 30) AS hit FROM s)
SELECT OfficeID, count(*) AS searches, count(*) FILTER (WHERE hit) AS converted, count(*) FILTER (WHERE hit) / count(*) AS rate
FROM h GROUP BY 1
