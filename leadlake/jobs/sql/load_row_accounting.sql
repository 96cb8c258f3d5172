SELECT feed, count(a.line) AS line_count,
    count(*) FILTER (line_no = 1) AS header_lines,
    count(*) FILTER (line_no <> 1 AND a.line = '') AS empty_lines,
    count(reason) AS malformed_lines,
    count(r.line) FILTER (reason IS NULL AND event_time IS NULL) AS untimed_rows,
    count(event_time) FILTER (reason IS NULL) - written AS duplicate_rows,
    written AS written_rows
FROM (SELECT feed, count(event_date) AS written FROM feeds LEFT JOIN loaded USING (feed) GROUP BY ALL)
LEFT JOIN all_lines a USING (feed)
LEFT JOIN read_lines r USING (feed, file_name, line_no)
GROUP BY feed, written
