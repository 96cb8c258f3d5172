WITH keyed (feed, key_value, key_date, event_date, version, landed_at) AS (
    SELECT 'leads', lead_id, NULL::date, created_at::date,
        [created_at::text, lower(channel), source, campaign], landed_at FROM t_leads
    UNION ALL SELECT 'messages', msg_id, NULL, msg_ts::date,
        [lead_id, lower(channel), msg_ts::text, from_side], landed_at FROM t_messages
    UNION ALL SELECT 'appointments', booking_id, NULL, booked_ts::date,
        [lead_id, booked_ts::text, status, service, (revenue + 0)::text], landed_at
    FROM t_appointments
    UNION ALL SELECT 'ads_spend', campaign, dt, dt, [(spend + 0)::text], landed_at FROM t_spend
)
SELECT feed, key_value, key_date, count(*) AS row_count, count(DISTINCT version) AS version_count,
    count(DISTINCT event_date) AS day_count, min(landed_at) AS first_landed,
    max(landed_at) AS last_landed
FROM keyed GROUP BY ALL HAVING count(*) > 1
