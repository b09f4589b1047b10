-- How many other airports each airport reaches in one to three directed legs.
WITH nodes AS (SELECT src AS port FROM legs UNION SELECT dst FROM legs),
r AS (SELECT a.src, a.dst FROM legs AS a
      UNION SELECT a.src, b.dst FROM legs AS a JOIN legs AS b ON a.dst = b.src
      UNION SELECT a.src, c.dst FROM legs AS a JOIN legs AS b ON a.dst = b.src JOIN legs AS c ON b.dst = c.src)
SELECT n.port, count(DISTINCT r.dst) FILTER (WHERE r.dst <> n.port) AS reachable
FROM nodes AS n LEFT JOIN r ON r.src = n.port
GROUP BY n.port
