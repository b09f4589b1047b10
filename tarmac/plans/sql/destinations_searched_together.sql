-- Pairs of destinations that an office searches on the same day.
WITH d AS (SELECT DISTINCT OfficeID, "Date" AS day, trim(Destination, ' ') AS name FROM valid_searches
           WHERE OfficeID IS NOT NULL AND "Date" IS NOT NULL AND trim(Destination, ' ') <> ''),
n AS (SELECT name, count(*) AS n FROM d GROUP BY 1),
p AS (SELECT x.name AS a, y.name AS b, count(*) AS office_days
      FROM d AS x JOIN d AS y ON x.OfficeID = y.OfficeID AND x.day = y.day AND x.name < y.name GROUP BY 1, 2)
SELECT a AS destination_a, b AS destination_b, office_days,
       office_days * (SELECT count(*) FROM (SELECT DISTINCT OfficeID, day FROM d)) / (na.n * nb.n) AS lift
FROM p JOIN n AS na ON na.name = a JOIN n AS nb ON nb.name = b
