SELECT c[1] AS msg_id, t[1] AS lead_id, t[2] AS channel, event_time AS msg_ts, t[3] AS from_side,
    event_date, y, m, d
FROM loaded WHERE feed = 'messages'
