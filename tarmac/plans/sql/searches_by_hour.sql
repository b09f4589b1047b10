-- Clean searches per hour of the day.
SELECT CAST(substr("Time", 1, 2) AS INTEGER) AS hour_of_day, count(*) AS searches FROM clean_searches GROUP BY 1
