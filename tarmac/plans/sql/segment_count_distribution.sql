-- Clean searches per declared number of segments.
SELECT NbSegments, count(*) AS searches FROM clean_searches GROUP BY 1
