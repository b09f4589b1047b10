-- Trimmed routes with the ten highest distinct clean-search counts, ties kept.
SELECT origin, destination, searches, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches,
             dense_rank() OVER (ORDER BY count(*) DESC) AS rnk
      FROM clean_searches WHERE Origin IS NOT NULL AND Destination IS NOT NULL GROUP BY 1, 2)
WHERE rnk <= 10
