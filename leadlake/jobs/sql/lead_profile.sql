SELECT lead_id, created_at, campaign, coalesce(source, 'Unknown') AS source, m.*, b.*
FROM first_touches l,
LATERAL (
    SELECT count(*) AS message_count, min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
    FROM unique_messages WHERE lead_id = l.lead_id
) m,
LATERAL (
    SELECT count(*) AS booking_count, coalesce(sum(revenue) FILTER (status = 'done'), 0) AS revenue
    FROM bookings WHERE lead_id = l.lead_id
) b
