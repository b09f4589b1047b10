-- After every file is merged: net passengers and activity span per booking leg.
SELECT rloc, trim(brd_port, ' ') AS brd_port, trim(off_port, ' ') AS off_port,
       CAST(coalesce(sum(pax), 0) AS BIGINT) AS net_pax, min(act_date) AS first_activity, max(act_date) AS last_activity,
       CASE WHEN coalesce(sum(pax), 0) <= 0 THEN 'cancelled' ELSE 'active' END AS status
FROM distinct_bookings WHERE rloc IS NOT NULL
GROUP BY 1, 2, 3
