-- Offices with the ten highest distinct clean-search counts, ties kept.
SELECT OfficeID, searches, CAST(rnk AS INTEGER) AS rnk
FROM (SELECT OfficeID, count(*) AS searches, dense_rank() OVER (ORDER BY count(*) DESC) AS rnk
      FROM clean_searches WHERE OfficeID IS NOT NULL GROUP BY 1)
WHERE rnk <= 10
