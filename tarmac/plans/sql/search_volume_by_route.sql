-- Clean searches per trimmed (origin, destination).
SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches
FROM clean_searches WHERE Origin IS NOT NULL AND Destination IS NOT NULL GROUP BY 1, 2
