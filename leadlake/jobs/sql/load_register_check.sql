SELECT feed || '_src' AS table_name, count(DISTINCT event_date) AS partition_count,
    count(event_date) AS row_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM feeds LEFT JOIN loaded USING (feed) GROUP BY feed
