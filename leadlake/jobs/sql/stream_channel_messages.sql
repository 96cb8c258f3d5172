SELECT msg_ts::date AS dt, channel, from_side, count(*) AS total_messages,
    count(*) FILTER (landed_at > msg_ts + INTERVAL 24 HOURS) AS late_messages
FROM messages GROUP BY ALL
