-- Monthly searches by route, then country, then as one rest, each from five offices or more.
WITH s AS (SELECT date_trunc('month', CAST(try_strptime("Date", '%Y-%m-%d') AS DATE)) AS month, o.port AS o, d.port AS d, o.ctry AS oc, d.ctry AS dc, OfficeID AS f
           FROM clean_searches JOIN airports o ON o.port = trim(Origin, ' ') JOIN airports d ON d.port = trim(Destination, ' ')
           WHERE OfficeID IS NOT NULL AND regexp_full_match("Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("Date", '%Y-%m-%d') IS NOT NULL),
a AS (SELECT *, (SELECT count(DISTINCT f) FROM s t WHERE t.month = s.month AND t.o = s.o AND t.d = s.d) AS n FROM s),
b AS (SELECT *, (SELECT count(DISTINCT f) FROM a t WHERE t.n < 5 AND t.month = a.month AND t.oc = a.oc AND t.dc = a.dc) AS m FROM a)
SELECT CAST(month AS DATE) AS month, 'route' AS level, o AS origin, d AS destination, count(*) AS searches, count(DISTINCT f) AS offices FROM b WHERE n >= 5 GROUP BY month, o, d
UNION ALL SELECT CAST(month AS DATE), 'country', oc, dc, count(*), count(DISTINCT f) FROM b WHERE n < 5 AND m >= 5 GROUP BY month, oc, dc
UNION ALL SELECT CAST(month AS DATE), 'rest', NULL, NULL, count(*), count(DISTINCT f) FROM b WHERE n < 5 AND m < 5 GROUP BY month HAVING count(DISTINCT f) >= 5
