SELECT *, date_diff('second', asked_at, answered_at) AS wait_seconds,
    EXISTS (FROM t_appointments WHERE lead_id = w.lead_id AND booked_ts >= asked_at) AS booked
FROM (
    SELECT *, (SELECT min(msg_ts) FROM t_messages
               WHERE lead_id = q.lead_id AND from_side = 'agent' AND msg_ts >= asked_at) AS answered_at
    FROM (
        SELECT lead_id, min(msg_ts) AS asked_at FROM t_messages
        WHERE from_side = 'lead' AND lead_id IS NOT NULL AND msg_ts IS NOT NULL GROUP BY lead_id
    ) q
) w
