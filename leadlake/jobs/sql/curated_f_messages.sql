SELECT * EXCLUDE (landed_at) RENAME (msg_id AS message_id, msg_ts AS message_ts),
    msg_ts::date AS message_date
FROM messages
