-- Every field of all valid lines as a row of its own, then figures per field.
WITH v AS (SELECT 'bookings' AS feed, list_position(['act_date', 'source', 'pos_ctry', 'pos_iata', 'pos_oid', 'rloc', 'cre_date', 'duration', 'distance', 'dep_port', 'dep_city', 'dep_ctry', 'arr_port',
       'arr_city', 'arr_ctry', 'lst_port', 'lst_city', 'lst_ctry', 'brd_port', 'brd_city', 'brd_ctry', 'off_port', 'off_city', 'off_ctry', 'mkt_port',
       'mkt_city', 'mkt_ctry', 'intl', 'route', 'carrier', 'bkg_class', 'cab_class', 'brd_time', 'off_time', 'pax', 'year', 'month', 'oid'], field) AS position, field, v, field IN ('pax', 'year', 'month', 'act_date') AS typed,
       CASE WHEN field IN ('pax', 'year', 'month') THEN TRY_CAST(v AS BIGINT) END AS i
FROM (SELECT CAST(COLUMNS(* EXCLUDE (src_file, line_no, line, landed_at)) AS VARCHAR) FROM valid_bookings) r UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(*)))
UNION ALL SELECT 'searches' AS feed, list_position(['Date', 'Time', 'TxnCode', 'OfficeID', 'Country', 'Origin', 'Destination', 'RoundTrip', 'NbSegments', 'Seg1Departure', 'Seg1Arrival', 'Seg1Date',
       'Seg1Carrier', 'Seg1BookingCode', 'Seg2Departure', 'Seg2Arrival', 'Seg2Date', 'Seg2Carrier', 'Seg2BookingCode', 'Seg3Departure', 'Seg3Arrival',
       'Seg3Date', 'Seg3Carrier', 'Seg3BookingCode', 'Seg4Departure', 'Seg4Arrival', 'Seg4Date', 'Seg4Carrier', 'Seg4BookingCode', 'Seg5Departure',
       'Seg5Arrival', 'Seg5Date', 'Seg5Carrier', 'Seg5BookingCode', 'Seg6Departure', 'Seg6Arrival', 'Seg6Date', 'Seg6Carrier', 'Seg6BookingCode',
       'From', 'IsPublishedForNeg', 'IsFromInternet', 'IsFromVista', 'TerminalID', 'InternetOffice'], field) AS position, field, v, field IN ('RoundTrip', 'NbSegments', 'Seg6Arrival', 'Seg6BookingCode', 'Time', 'Seg1Date', 'Seg2Date', 'Seg3Date', 'Seg4Date', 'Seg5Date') AS typed,
       CASE WHEN field IN ('RoundTrip', 'NbSegments', 'Seg6Arrival', 'Seg6BookingCode') THEN TRY_CAST(v AS BIGINT) END AS i
FROM (SELECT CAST(COLUMNS(* EXCLUDE (src_file, line_no, line, landed_at)) AS VARCHAR) FROM valid_searches) r UNPIVOT INCLUDE NULLS (v FOR field IN (COLUMNS(*)))),
c AS (SELECT *, count(*) OVER (PARTITION BY feed, field, v) AS n FROM v)
SELECT feed, CAST(position AS INTEGER) AS position, field, count(*) AS lines, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values,
       count(*) FILTER (NOT typed AND (v LIKE ' %' OR v LIKE '% ')) AS padded,
       arg_min(v, (i, v)) FILTER (v IS NOT NULL) AS min_value, arg_max(v, (i, v)) FILTER (v IS NOT NULL) AS max_value,
       arg_min(v, (-n, i, v)) FILTER (v IS NOT NULL) AS top_value, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM c GROUP BY feed, position, field
