-- Per activity month, valid lines and those landed after the month ended.
SELECT CAST(date_trunc('month', act_date) AS DATE) AS activity_month,
       count(*) AS data_lines,
       count(*) FILTER (WHERE CAST(landed_at AS DATE) >= CAST(date_trunc('month', act_date) + INTERVAL 1 MONTH AS DATE)) AS late_lines,
       CAST(max(date_diff('day', CAST(act_date AS DATE), CAST(landed_at AS DATE))) AS INTEGER) AS max_delay_days
FROM valid_bookings WHERE act_date IS NOT NULL
GROUP BY 1
