-- Parsed search lines: every data line of search_lines (not line 1 of its file, not empty
-- or all spaces), split at every '^', with its typed fields, field_count and
-- is_valid. Wrong field counts give NULL fields; typed fields are NULL when
-- their text is not a value of their kind.
SELECT src_file, line_no, line, landed_at, field_count,
       CASE WHEN field_count = 45 THEN nullif(f[1], '') END AS "Date",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[2], ''), ' '), '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime('1970-01-01 ' || trim(nullif(f[2], ''), ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN trim(nullif(f[2], ''), ' ') END END AS "Time",
       CASE WHEN field_count = 45 THEN nullif(f[3], '') END AS "TxnCode",
       CASE WHEN field_count = 45 THEN nullif(f[4], '') END AS "OfficeID",
       CASE WHEN field_count = 45 THEN nullif(f[5], '') END AS "Country",
       CASE WHEN field_count = 45 THEN nullif(f[6], '') END AS "Origin",
       CASE WHEN field_count = 45 THEN nullif(f[7], '') END AS "Destination",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(nullif(f[8], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[8], '') AS INTEGER) END END AS "RoundTrip",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(nullif(f[9], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[9], '') AS INTEGER) END END AS "NbSegments",
       CASE WHEN field_count = 45 THEN nullif(f[10], '') END AS "Seg1Departure",
       CASE WHEN field_count = 45 THEN nullif(f[11], '') END AS "Seg1Arrival",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[12], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[12], ''), ' ')) = 10 THEN trim(nullif(f[12], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[12], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "Seg1Date",
       CASE WHEN field_count = 45 THEN nullif(f[13], '') END AS "Seg1Carrier",
       CASE WHEN field_count = 45 THEN nullif(f[14], '') END AS "Seg1BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[15], '') END AS "Seg2Departure",
       CASE WHEN field_count = 45 THEN nullif(f[16], '') END AS "Seg2Arrival",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[17], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[17], ''), ' ')) = 10 THEN trim(nullif(f[17], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[17], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "Seg2Date",
       CASE WHEN field_count = 45 THEN nullif(f[18], '') END AS "Seg2Carrier",
       CASE WHEN field_count = 45 THEN nullif(f[19], '') END AS "Seg2BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[20], '') END AS "Seg3Departure",
       CASE WHEN field_count = 45 THEN nullif(f[21], '') END AS "Seg3Arrival",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[22], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[22], ''), ' ')) = 10 THEN trim(nullif(f[22], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[22], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "Seg3Date",
       CASE WHEN field_count = 45 THEN nullif(f[23], '') END AS "Seg3Carrier",
       CASE WHEN field_count = 45 THEN nullif(f[24], '') END AS "Seg3BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[25], '') END AS "Seg4Departure",
       CASE WHEN field_count = 45 THEN nullif(f[26], '') END AS "Seg4Arrival",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[27], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[27], ''), ' ')) = 10 THEN trim(nullif(f[27], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[27], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "Seg4Date",
       CASE WHEN field_count = 45 THEN nullif(f[28], '') END AS "Seg4Carrier",
       CASE WHEN field_count = 45 THEN nullif(f[29], '') END AS "Seg4BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[30], '') END AS "Seg5Departure",
       CASE WHEN field_count = 45 THEN nullif(f[31], '') END AS "Seg5Arrival",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(trim(nullif(f[32], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[32], ''), ' ')) = 10 THEN trim(nullif(f[32], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[32], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "Seg5Date",
       CASE WHEN field_count = 45 THEN nullif(f[33], '') END AS "Seg5Carrier",
       CASE WHEN field_count = 45 THEN nullif(f[34], '') END AS "Seg5BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[35], '') END AS "Seg6Departure",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(nullif(f[36], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[36], '') AS INTEGER) END END AS "Seg6Arrival",
       CASE WHEN field_count = 45 THEN nullif(f[37], '') END AS "Seg6Date",
       CASE WHEN field_count = 45 THEN nullif(f[38], '') END AS "Seg6Carrier",
       CASE WHEN field_count = 45 THEN CASE WHEN regexp_full_match(nullif(f[39], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[39], '') AS INTEGER) END END AS "Seg6BookingCode",
       CASE WHEN field_count = 45 THEN nullif(f[40], '') END AS "From",
       CASE WHEN field_count = 45 THEN nullif(f[41], '') END AS "IsPublishedForNeg",
       CASE WHEN field_count = 45 THEN nullif(f[42], '') END AS "IsFromInternet",
       CASE WHEN field_count = 45 THEN nullif(f[43], '') END AS "IsFromVista",
       CASE WHEN field_count = 45 THEN nullif(f[44], '') END AS "TerminalID",
       CASE WHEN field_count = 45 THEN nullif(f[45], '') END AS "InternetOffice",
       (field_count = 45
        AND (nullif(f[2], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[2], ''), ' '), '[0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime('1970-01-01 ' || trim(nullif(f[2], ''), ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN trim(nullif(f[2], ''), ' ') END IS NOT NULL)
        AND (nullif(f[8], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[8], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[8], '') AS INTEGER) END IS NOT NULL)
        AND (nullif(f[9], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[9], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[9], '') AS INTEGER) END IS NOT NULL)
        AND (nullif(f[12], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[12], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[12], ''), ' ')) = 10 THEN trim(nullif(f[12], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[12], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[17], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[17], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[17], ''), ' ')) = 10 THEN trim(nullif(f[17], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[17], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[22], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[22], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[22], ''), ' ')) = 10 THEN trim(nullif(f[22], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[22], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[27], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[27], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[27], ''), ' ')) = 10 THEN trim(nullif(f[27], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[27], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[32], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[32], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[32], ''), ' ')) = 10 THEN trim(nullif(f[32], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[32], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[36], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[36], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[36], '') AS INTEGER) END IS NOT NULL)
        AND (nullif(f[39], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[39], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[39], '') AS INTEGER) END IS NOT NULL)) AS is_valid
FROM (SELECT *, string_split(line, '^') AS f, len(string_split(line, '^')) AS field_count
      FROM search_lines
      WHERE line_no > 1 AND trim(line, ' ') <> '') AS split_lines
