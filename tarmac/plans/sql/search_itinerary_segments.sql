-- One row per valid search line and used segment.
SELECT src_file, line_no, 1 AS seg, CAST("Seg1Departure" AS VARCHAR) AS departure,
       CAST("Seg1Arrival" AS VARCHAR) AS arrival, CAST("Seg1Date" AS DATE) AS seg_date,
       CAST("Seg1Carrier" AS VARCHAR) AS carrier, CAST("Seg1BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg1Departure" IS NOT NULL OR "Seg1Arrival" IS NOT NULL
UNION ALL
SELECT src_file, line_no, 2 AS seg, CAST("Seg2Departure" AS VARCHAR) AS departure,
       CAST("Seg2Arrival" AS VARCHAR) AS arrival, CAST("Seg2Date" AS DATE) AS seg_date,
       CAST("Seg2Carrier" AS VARCHAR) AS carrier, CAST("Seg2BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg2Departure" IS NOT NULL OR "Seg2Arrival" IS NOT NULL
UNION ALL
SELECT src_file, line_no, 3 AS seg, CAST("Seg3Departure" AS VARCHAR) AS departure,
       CAST("Seg3Arrival" AS VARCHAR) AS arrival, CAST("Seg3Date" AS DATE) AS seg_date,
       CAST("Seg3Carrier" AS VARCHAR) AS carrier, CAST("Seg3BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg3Departure" IS NOT NULL OR "Seg3Arrival" IS NOT NULL
UNION ALL
SELECT src_file, line_no, 4 AS seg, CAST("Seg4Departure" AS VARCHAR) AS departure,
       CAST("Seg4Arrival" AS VARCHAR) AS arrival, CAST("Seg4Date" AS DATE) AS seg_date,
       CAST("Seg4Carrier" AS VARCHAR) AS carrier, CAST("Seg4BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg4Departure" IS NOT NULL OR "Seg4Arrival" IS NOT NULL
UNION ALL
SELECT src_file, line_no, 5 AS seg, CAST("Seg5Departure" AS VARCHAR) AS departure,
       CAST("Seg5Arrival" AS VARCHAR) AS arrival, CAST("Seg5Date" AS DATE) AS seg_date,
       CAST("Seg5Carrier" AS VARCHAR) AS carrier, CAST("Seg5BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg5Departure" IS NOT NULL OR "Seg5Arrival" IS NOT NULL
UNION ALL
SELECT src_file, line_no, 6 AS seg, CAST("Seg6Departure" AS VARCHAR) AS departure,
       CAST("Seg6Arrival" AS VARCHAR) AS arrival, CASE WHEN regexp_full_match("Seg6Date", '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime("Seg6Date", '%Y-%m-%d') AS DATE) END AS seg_date,
       CAST("Seg6Carrier" AS VARCHAR) AS carrier, CAST("Seg6BookingCode" AS VARCHAR) AS booking_code
FROM valid_searches WHERE "Seg6Departure" IS NOT NULL OR "Seg6Arrival" IS NOT NULL
