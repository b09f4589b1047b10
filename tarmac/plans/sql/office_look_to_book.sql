-- Per office, clean searches against net booked passengers.
WITH s AS (SELECT OfficeID AS office, count(*) AS searches FROM clean_searches WHERE OfficeID IS NOT NULL GROUP BY 1),
b AS (SELECT pos_oid AS office, coalesce(sum(pax), 0) AS pax FROM distinct_bookings WHERE pos_oid IS NOT NULL GROUP BY 1)
SELECT coalesce(s.office, b.office) AS office, CAST(coalesce(s.searches, 0) AS BIGINT) AS searches,
       CAST(coalesce(b.pax, 0) AS BIGINT) AS booked_pax,
       CASE WHEN coalesce(b.pax, 0) > 0 THEN coalesce(s.searches, 0) / b.pax END AS ratio
FROM s FULL JOIN b ON s.office = b.office
