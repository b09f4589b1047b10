-- Distinct positive bookings per number of days from activity to boarding.
SELECT CAST(date_diff('day', CAST(act_date AS DATE), CAST(b AS DATE)) AS INTEGER) AS lead_days,
       count(*) AS booking_rows, CAST(sum(pax) AS BIGINT) AS pax
FROM (SELECT *, CASE WHEN regexp_full_match(brd_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(brd_time, '%Y-%m-%d %H:%M:%S') END AS b
      FROM distinct_bookings)
WHERE pax > 0 AND act_date IS NOT NULL AND b IS NOT NULL
GROUP BY 1
