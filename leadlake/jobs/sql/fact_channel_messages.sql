SELECT msg_ts::date AS dt, channel, from_side, count(*) AS total_messages FROM messages GROUP BY ALL
