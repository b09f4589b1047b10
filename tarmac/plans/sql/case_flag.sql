-- Clean searches with a round-trip flag.
SELECT *, CAST(CASE WHEN RoundTrip = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_round_trip FROM clean_searches
