-- Distinct bookings per cabin class and band of 30 days before boarding.
WITH r AS (SELECT cab_class, pax, CAST(CASE WHEN regexp_full_match(brd_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(brd_time, '%Y-%m-%d %H:%M:%S') END AS DATE) - CAST(act_date AS DATE) AS lead_days FROM distinct_bookings WHERE pax > 0),
g AS (SELECT cab_class, CAST(floor(lead_days / 30) * 30 AS INTEGER) AS band_start, count(*) AS booking_rows, CAST(sum(pax) AS BIGINT) AS pax
      FROM r WHERE lead_days IS NOT NULL GROUP BY 1, 2)
SELECT *, booking_rows / sum(booking_rows) OVER (PARTITION BY cab_class) AS share FROM g
