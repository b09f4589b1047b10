-- Number of valid booking lines.
SELECT count(*) AS "rows" FROM valid_bookings
