SELECT * EXCLUDE (landed_at), msg_ts::date AS event_date,
    year(msg_ts)::int AS y, month(msg_ts)::int AS m, day(msg_ts)::int AS d
FROM messages WHERE msg_ts::date BETWEEN DATE '2025-12-20' AND DATE '2026-01-10'
