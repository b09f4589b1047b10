-- Each airport with the smallest code of its undirected connected group.
WITH RECURSIVE und AS (SELECT src, dst FROM legs UNION SELECT dst, src FROM legs),
walk(node, reach) AS (
  SELECT src, src FROM und
  UNION
  SELECT walk.node, und.dst FROM walk JOIN und ON und.src = walk.reach)
SELECT node AS port, min(reach) AS component FROM walk GROUP BY node
