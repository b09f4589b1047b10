-- Clean searches per trimmed origin and calendar month.
SELECT trim(Origin, ' ') AS origin, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS searches
FROM (SELECT *, CASE WHEN regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime("Date", '%Y-%m-%d') AS DATE) END AS d
      FROM clean_searches)
WHERE d IS NOT NULL AND Origin IS NOT NULL
GROUP BY 1, 2
