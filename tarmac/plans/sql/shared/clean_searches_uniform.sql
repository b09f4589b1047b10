-- Clean searches under the layout with segment 6 typed like segments 1 to 5.
SELECT DISTINCT * EXCLUDE (src_file, line_no, line, landed_at, field_count, is_valid)
FROM parsed_search_lines_uniform WHERE is_valid
