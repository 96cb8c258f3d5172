SELECT * EXCLUDE (landed_at), created_at::date AS event_date FROM leads
