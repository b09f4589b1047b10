-- Legs and passengers under way per hour; the peak is taken at every boarding and full hour.
WITH r AS (SELECT rloc, trim(brd_port, ' ') AS b, trim(off_port, ' ') AS o, pax,
                  CASE WHEN regexp_full_match(brd_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(brd_time, '%Y-%m-%d %H:%M:%S') END AS t,
                  CASE WHEN regexp_full_match(off_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(off_time, '%Y-%m-%d %H:%M:%S') END AS u
           FROM distinct_bookings WHERE rloc IS NOT NULL AND brd_port IS NOT NULL AND off_port IS NOT NULL),
l AS (SELECT rloc, b, o, sum(pax) AS pax, min(t) FILTER (pax > 0) AS t FROM r GROUP BY ALL HAVING sum(pax) > 0),
g AS (SELECT l.rloc, l.b, l.o, l.pax, l.t, min(r.u) AS u FROM l JOIN r ON r.rloc = l.rloc AND r.b = l.b AND r.o = l.o AND r.t = l.t
      WHERE r.pax > 0 AND r.u > r.t GROUP BY ALL HAVING min(r.u) <= l.t + INTERVAL 24 HOUR),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', t), u - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour FROM g),
m AS (SELECT DISTINCT hour, greatest(t, hour) AS at FROM h),
p AS (SELECT hour, max(pax) AS peak FROM (SELECT m.hour, m.at, sum(h.pax) AS pax FROM m JOIN h ON h.hour = m.hour AND h.t <= m.at AND h.u > m.at GROUP BY ALL) GROUP BY hour)
SELECT h.hour, count(*) AS legs, CAST(sum(h.pax) AS BIGINT) AS pax, CAST(max(p.peak) AS BIGINT) AS peak_pax FROM h JOIN p ON p.hour = h.hour GROUP BY h.hour
