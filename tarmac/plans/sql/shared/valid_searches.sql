-- Valid search lines, copies kept, with their line identity.
SELECT * EXCLUDE (field_count, is_valid) FROM parsed_search_lines WHERE is_valid
