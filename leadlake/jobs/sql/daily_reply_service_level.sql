SELECT dt, count(*) AS questions, count(wait) AS answered,
    count(*) FILTER (wait <= 900) AS answered_in_15m, avg(wait) AS mean_wait,
    median(wait) AS median_wait
FROM (
    SELECT q.msg_ts::date AS dt, date_diff('second', q.msg_ts, a.msg_ts) AS wait
    FROM (
        SELECT DISTINCT lead_id, msg_ts FROM t_messages
        WHERE from_side = 'lead' AND lead_id IS NOT NULL AND msg_ts IS NOT NULL
    ) q
    ASOF LEFT JOIN (FROM t_messages WHERE from_side = 'agent') a
        ON a.lead_id = q.lead_id AND q.msg_ts <= a.msg_ts
)
GROUP BY dt
