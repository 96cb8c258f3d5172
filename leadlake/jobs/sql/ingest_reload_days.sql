SELECT event_date, count(*) AS row_count, if(load = 'late', 2, 1) AS load_no,
    max(event_time) AS last_msg_ts
FROM loads WHERE feed = 'messages' AND load <> 'all'
GROUP BY event_date, load
QUALIFY load_no = max(load_no) OVER (PARTITION BY event_date)
