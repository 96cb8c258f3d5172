SELECT weekday_no::int AS weekday_no, hour_no::int AS hour_no,
    count(*) FILTER (from_side = 'lead') AS from_lead,
    count(*) FILTER (from_side = 'agent') AS from_agent,
    count(*) FILTER (from_side = 'system') AS from_system,
    count(msg_id) - from_lead - from_agent - from_system AS from_other,
    coalesce(max(that_hour), 0) AS peak_messages
FROM (FROM range(1, 8) w (weekday_no), range(24) h (hour_no))
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', msg_ts)) AS that_hour
    FROM unique_messages
) ON isodow(msg_ts) = weekday_no AND hour(msg_ts) = hour_no
GROUP BY weekday_no, hour_no
