-- Trimmed routes with at least one percent of all clean searches.
WITH c AS (SELECT trim(Origin, ' ') AS origin, trim(Destination, ' ') AS destination, count(*) AS searches
           FROM clean_searches WHERE Origin IS NOT NULL AND Destination IS NOT NULL GROUP BY 1, 2)
SELECT * FROM c WHERE searches >= 0.01 * (SELECT sum(searches) FROM c)
