SELECT feed, file_name, line_no, line, reason FROM read_lines WHERE reason IS NOT NULL
