-- Clean searches per number of days from the search date to the first flight.
SELECT CAST(date_diff('day', d, CAST("Seg1Date" AS DATE)) AS INTEGER) AS lead_days, count(*) AS searches
FROM (SELECT *, CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS d
      FROM clean_searches)
WHERE d IS NOT NULL AND "Seg1Date" IS NOT NULL
GROUP BY 1
