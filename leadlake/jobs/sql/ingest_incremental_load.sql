SELECT r.feed, r.run_no,
    count(a.feed) FILTER (a.run_no = r.run_no) AS appended_rows,
    count(a.feed) AS stored_rows,
    max(a.event_time) AS high_water_mark
FROM (SELECT feed, unnest([1, 2, 3]) AS run_no FROM feeds) r
LEFT JOIN appended a ON a.feed = r.feed AND a.run_no <= r.run_no
GROUP BY r.feed, r.run_no
