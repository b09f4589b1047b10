-- Valid distinct searches.
SELECT * FROM clean_searches
