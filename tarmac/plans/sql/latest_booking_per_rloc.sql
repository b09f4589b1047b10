-- The most recent valid activity line of each record locator.
SELECT rloc, act_date, dep_port, arr_port, pax, src_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY rloc
                                   ORDER BY act_date DESC NULLS LAST, landed_at DESC, src_file DESC, line_no DESC) AS rn
      FROM valid_bookings WHERE rloc IS NOT NULL)
WHERE rn = 1
