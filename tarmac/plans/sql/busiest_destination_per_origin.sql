-- For each trimmed origin, the destination(s) searched most often.
SELECT origin, destination, searches
FROM (SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches,
             max(count(*)) OVER (PARTITION BY trim(Origin, ' ')) AS top
      FROM clean_searches WHERE Origin IS NOT NULL AND Destination IS NOT NULL GROUP BY 1, 2)
WHERE searches = top
