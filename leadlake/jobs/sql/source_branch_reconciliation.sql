WITH keyed (feed, id, id_date, event_time, texts, amount) AS (
    SELECT 'leads', lead_id, NULL::date, created_at, NULL::text[], NULL::double FROM t_leads
    UNION ALL SELECT 'messages', msg_id, NULL, msg_ts, NULL, NULL FROM t_messages
    UNION ALL SELECT 'ads_spend', campaign, dt, dt::timestamptz, NULL, spend FROM t_spend
    UNION ALL
    SELECT 'appointments', booking_id, NULL, booked_ts, [lead_id, status, service], revenue
    FROM t_appointments
),
marked AS (
    SELECT *, event_time IS NOT NULL AND row_number() OVER (
        PARTITION BY feed, id, id_date
        ORDER BY event_time, texts[1], texts[2], texts[3], amount) = 1 AS kept
    FROM keyed
)
SELECT feed, event_time::date AS event_date, count(*) AS raw_rows,
    count(*) FILTER (kept) AS clean_rows, sum(amount) AS raw_amount,
    sum(amount) FILTER (kept) AS clean_amount
FROM marked GROUP BY ALL
