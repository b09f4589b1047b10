-- Valid distinct searches under the uniform-segment layout.
SELECT * FROM clean_searches_uniform
