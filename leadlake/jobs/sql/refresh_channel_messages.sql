SELECT msg_ts::date AS dt, channel, from_side, count(*) AS total_messages,
    max(max(landed_at)) OVER (PARTITION BY dt) >= TIMESTAMPTZ '2026-01-25' AS refreshed
FROM messages GROUP BY dt, channel, from_side
