-- Each office's searches grouped into sessions split by gaps over thirty minutes.
WITH m AS (SELECT OfficeID, try_strptime("Date" || ' ' || "Time", '%Y-%m-%d %H:%M:%S') AS moment
           FROM clean_searches
           WHERE OfficeID IS NOT NULL AND "Time" IS NOT NULL AND regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
f AS (SELECT OfficeID, moment,
             CASE WHEN moment - lag(moment) OVER (PARTITION BY OfficeID ORDER BY moment) <= INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS new_session
      FROM m WHERE moment IS NOT NULL),
g AS (SELECT OfficeID, moment,
             sum(new_session) OVER (PARTITION BY OfficeID ORDER BY moment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM f)
SELECT OfficeID, min(moment) AS session_start, max(moment) AS session_end, count(*) AS searches
FROM g GROUP BY OfficeID, sid
