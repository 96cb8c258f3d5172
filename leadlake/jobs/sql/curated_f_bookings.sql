SELECT * EXCLUDE (booked_ts, landed_at), booked_ts, booked_ts::date AS event_date FROM appointments
