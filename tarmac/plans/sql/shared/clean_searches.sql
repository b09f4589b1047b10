-- Valid search rows made distinct on all 45 parsed values (NULL equals NULL).
SELECT DISTINCT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_searches
