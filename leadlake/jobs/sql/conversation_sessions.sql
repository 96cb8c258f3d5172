SELECT lead_id, session_no, min(msg_ts) AS started_at, max(msg_ts) AS ended_at,
    count(DISTINCT msg_id) AS message_count, count(*) FILTER (from_side = 'agent') > 0 AS has_agent
FROM (
    SELECT *, sum(opens) OVER (PARTITION BY lead_id ORDER BY msg_ts)::int AS session_no
    FROM (
        SELECT *, if(date_diff('second', lag(msg_ts) OVER w, msg_ts) <= 1800, 0, 1) AS opens
        FROM t_messages WHERE lead_id IS NOT NULL AND msg_ts IS NOT NULL
        WINDOW w AS (PARTITION BY lead_id ORDER BY msg_ts)
    )
)
GROUP BY lead_id, session_no
