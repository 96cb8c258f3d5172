SELECT DISTINCT lead_id, created_at, booking_id, booked_ts,
    date_diff('second', created_at, booked_ts) AS delay_seconds
FROM t_leads JOIN t_appointments USING (lead_id)
WHERE booking_id IS NOT NULL AND booked_ts BETWEEN created_at AND created_at + INTERVAL 168 HOURS
