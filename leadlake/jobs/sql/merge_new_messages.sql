SELECT msg_id, lead_id, lower(channel) AS channel, msg_ts, from_side, landed_at,
    msg_ts::date AS event_date
FROM t_messages WHERE msg_id IS NOT NULL AND msg_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY msg_id ORDER BY landed_at, lead_id, lower(channel), msg_ts, from_side) = 1
