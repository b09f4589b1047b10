-- Clean searches per (OfficeID, Date) as stored.
SELECT OfficeID, "Date", count(*) AS searches FROM clean_searches GROUP BY 1, 2
