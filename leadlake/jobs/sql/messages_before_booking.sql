SELECT booking_id, b.lead_id, booked_ts, count(msg_id) AS message_count,
    count(*) FILTER (from_side = 'agent') AS agent_count, max(msg_ts) AS last_msg_ts
FROM bookings b
LEFT JOIN unique_messages m
    ON m.lead_id = b.lead_id AND msg_ts >= booked_ts - INTERVAL 168 HOURS AND msg_ts < booked_ts
GROUP BY ALL
