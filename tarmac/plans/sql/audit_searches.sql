-- Total, duplicate, distinct and corrupt search data lines.
SELECT CAST((SELECT count(*) FROM parsed_search_lines) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM valid_searches) - (SELECT count(*) FROM clean_searches) AS BIGINT) AS duplicate_rows,
       CAST((SELECT count(*) FROM clean_searches) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM parsed_search_lines WHERE NOT is_valid) AS BIGINT) AS corrupt_rows
