-- Per searching country, clean searches and the share of round trips.
SELECT Country, count(*) AS searches, count(*) FILTER (WHERE RoundTrip = 1) AS round_trips,
       (count(*) FILTER (WHERE RoundTrip = 1)) / count(*) AS share
FROM clean_searches GROUP BY 1
