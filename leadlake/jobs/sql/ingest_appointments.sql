SELECT c[1] AS booking_id, t[1] AS lead_id, event_time AS booked_ts, t[2] AS status,
    t[3] AS service, amount AS revenue, event_date, y, m, d
FROM loaded WHERE feed = 'appointments'
