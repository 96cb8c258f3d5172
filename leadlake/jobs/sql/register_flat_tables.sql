WITH counted (feed, row_count, names, filled) AS (
    SELECT 'leads', count(*), ['lead_id', 'created_at', 'channel', 'source', 'campaign'],
        [count(lead_id), count(created_at), count(channel), count(source), count(campaign)]
    FROM leads
    UNION ALL
    SELECT 'messages', count(*), ['msg_id', 'lead_id', 'channel', 'msg_ts', 'from_side'],
        [count(msg_id), count(lead_id), count(channel), count(msg_ts), count(from_side)]
    FROM messages
    UNION ALL
    SELECT 'appointments', count(*),
        ['booking_id', 'lead_id', 'booked_ts', 'status', 'service', 'revenue'],
        [count(booking_id), count(lead_id), count(booked_ts), count(status), count(service),
         count(revenue)]
    FROM appointments
    UNION ALL
    SELECT 'ads_spend', count(*), ['campaign', 'dt', 'spend'],
        [count(campaign), count(dt), count(spend)]
    FROM ads_spend
)
SELECT 'src_' || feed AS table_name, names[i] AS column_name, i::int AS ordinal,
    CASE names[i] WHEN 'dt' THEN 'date' WHEN 'spend' THEN 'double' ELSE 'string' END AS data_type,
    row_count, filled[i] AS filled_count
FROM (SELECT *, generate_subscripts(names, 1) AS i FROM counted)
