WITH people (feed, lead_id, event_time, landed_at, revenue) AS (
    SELECT 'leads', lead_id, created_at, landed_at, NULL::double FROM t_leads
    UNION ALL SELECT 'messages', lead_id, msg_ts, landed_at, NULL FROM t_messages
    UNION ALL SELECT 'appointments', lead_id, booked_ts, landed_at, revenue FROM t_appointments
)
SELECT feed, event_time::date AS event_date, count(*) AS rows_before,
    count(*) FILTER (erased) AS erased_rows,
    count(*) FILTER (NOT erased OR feed = 'appointments') AS rows_after,
    count(DISTINCT lead_id) FILTER (NOT erased) AS leads_after, sum(revenue) AS revenue
FROM (
    SELECT *, lead_id IS NOT NULL AND TIMESTAMPTZ '2025-12-01' >
        max(coalesce(event_time, landed_at)) OVER (PARTITION BY lead_id) AS erased
    FROM people)
GROUP BY ALL
