SELECT c[1] AS lead_id, event_time AS created_at, t[1] AS channel, t[2] AS source, t[3] AS campaign,
    event_date, y, m, d
FROM loaded WHERE feed = 'leads'
