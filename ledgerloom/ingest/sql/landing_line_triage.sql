SELECT * EXCLUDE (doc, is_blank, last_modified) FROM parsed_lines
