-- Each valid search row seen n times comes out n-1 times.
SELECT * EXCLUDE (src_file, line_no, line, landed_at) FROM valid_searches
EXCEPT ALL
SELECT * FROM clean_searches
