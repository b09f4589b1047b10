-- Per trimmed origin, clean searches whose route was ever booked, and their share.
WITH f AS (SELECT s.Origin, CASE WHEN EXISTS (SELECT 1 FROM booked_routes_trimmed AS r
                                              WHERE r.dep_port = trim(s.Origin, ' ') AND r.arr_port = trim(s.Destination, ' '))
                                 THEN 1 ELSE 0 END AS flag
           FROM clean_searches AS s)
SELECT trim(Origin, ' ') AS origin, count(*) AS searches, CAST(sum(flag) AS BIGINT) AS flagged, sum(flag) / count(*) AS share
FROM f GROUP BY 1
