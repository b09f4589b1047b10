-- Parsed booking lines: every data line of booking_lines (not line 1 of its file, not empty
-- or all spaces), split at every '^', with its typed fields, field_count and
-- is_valid. Wrong field counts give NULL fields; typed fields are NULL when
-- their text is not a value of their kind.
SELECT src_file, line_no, line, landed_at, field_count,
       CASE WHEN field_count = 38 THEN CASE WHEN regexp_full_match(trim(nullif(f[1], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[1], ''), ' ')) = 10 THEN trim(nullif(f[1], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[1], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END END AS "act_date",
       CASE WHEN field_count = 38 THEN nullif(f[2], '') END AS "source",
       CASE WHEN field_count = 38 THEN nullif(f[3], '') END AS "pos_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[4], '') END AS "pos_iata",
       CASE WHEN field_count = 38 THEN nullif(f[5], '') END AS "pos_oid",
       CASE WHEN field_count = 38 THEN nullif(f[6], '') END AS "rloc",
       CASE WHEN field_count = 38 THEN nullif(f[7], '') END AS "cre_date",
       CASE WHEN field_count = 38 THEN nullif(f[8], '') END AS "duration",
       CASE WHEN field_count = 38 THEN nullif(f[9], '') END AS "distance",
       CASE WHEN field_count = 38 THEN nullif(f[10], '') END AS "dep_port",
       CASE WHEN field_count = 38 THEN nullif(f[11], '') END AS "dep_city",
       CASE WHEN field_count = 38 THEN nullif(f[12], '') END AS "dep_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[13], '') END AS "arr_port",
       CASE WHEN field_count = 38 THEN nullif(f[14], '') END AS "arr_city",
       CASE WHEN field_count = 38 THEN nullif(f[15], '') END AS "arr_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[16], '') END AS "lst_port",
       CASE WHEN field_count = 38 THEN nullif(f[17], '') END AS "lst_city",
       CASE WHEN field_count = 38 THEN nullif(f[18], '') END AS "lst_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[19], '') END AS "brd_port",
       CASE WHEN field_count = 38 THEN nullif(f[20], '') END AS "brd_city",
       CASE WHEN field_count = 38 THEN nullif(f[21], '') END AS "brd_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[22], '') END AS "off_port",
       CASE WHEN field_count = 38 THEN nullif(f[23], '') END AS "off_city",
       CASE WHEN field_count = 38 THEN nullif(f[24], '') END AS "off_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[25], '') END AS "mkt_port",
       CASE WHEN field_count = 38 THEN nullif(f[26], '') END AS "mkt_city",
       CASE WHEN field_count = 38 THEN nullif(f[27], '') END AS "mkt_ctry",
       CASE WHEN field_count = 38 THEN nullif(f[28], '') END AS "intl",
       CASE WHEN field_count = 38 THEN nullif(f[29], '') END AS "route",
       CASE WHEN field_count = 38 THEN nullif(f[30], '') END AS "carrier",
       CASE WHEN field_count = 38 THEN nullif(f[31], '') END AS "bkg_class",
       CASE WHEN field_count = 38 THEN nullif(f[32], '') END AS "cab_class",
       CASE WHEN field_count = 38 THEN nullif(f[33], '') END AS "brd_time",
       CASE WHEN field_count = 38 THEN nullif(f[34], '') END AS "off_time",
       CASE WHEN field_count = 38 THEN CASE WHEN regexp_full_match(nullif(f[35], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[35], '') AS INTEGER) END END AS "pax",
       CASE WHEN field_count = 38 THEN CASE WHEN regexp_full_match(nullif(f[36], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[36], '') AS INTEGER) END END AS "year",
       CASE WHEN field_count = 38 THEN CASE WHEN regexp_full_match(nullif(f[37], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[37], '') AS INTEGER) END END AS "month",
       CASE WHEN field_count = 38 THEN nullif(f[38], '') END AS "oid",
       (field_count = 38
        AND (nullif(f[1], '') IS NULL OR CASE WHEN regexp_full_match(trim(nullif(f[1], ''), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN try_strptime(CASE WHEN length(trim(nullif(f[1], ''), ' ')) = 10 THEN trim(nullif(f[1], ''), ' ') || ' 00:00:00' ELSE trim(nullif(f[1], ''), ' ') END, '%Y-%m-%d %H:%M:%S') END IS NOT NULL)
        AND (nullif(f[35], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[35], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[35], '') AS INTEGER) END IS NOT NULL)
        AND (nullif(f[36], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[36], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[36], '') AS INTEGER) END IS NOT NULL)
        AND (nullif(f[37], '') IS NULL OR CASE WHEN regexp_full_match(nullif(f[37], ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(f[37], '') AS INTEGER) END IS NOT NULL)) AS is_valid
FROM (SELECT *, string_split(line, '^') AS f, len(string_split(line, '^')) AS field_count
      FROM booking_lines
      WHERE line_no > 1 AND trim(line, ' ') <> '') AS split_lines
