SELECT feed || '_src' AS table_name,
    count(DISTINCT event_time::date) FILTER (year(event_time) < 2026) AS partitions_before,
    count(event_time) FILTER (year(event_time) < 2026) AS rows_before,
    count(DISTINCT event_time::date) AS partitions_after,
    count(event_time) AS rows_after
FROM feeds LEFT JOIN all_rows USING (feed) GROUP BY feed
