SELECT booking_id, lead_id, booked_ts, status, service, revenue, landed_at,
    booked_ts::date AS event_date
FROM bookings
