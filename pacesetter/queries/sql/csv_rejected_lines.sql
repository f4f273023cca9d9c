SELECT path, line_number, reason, line FROM csv_lines WHERE reason IS NOT NULL
