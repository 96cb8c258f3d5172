WITH deliveries (feed, route, id, day, landed_at) AS (
    SELECT 'leads', 'typed', lead_id, created_at::date, landed_at FROM t_leads
    UNION ALL SELECT 'messages', 'typed', msg_id, msg_ts::date, landed_at FROM t_messages
    UNION ALL SELECT 'appointments', 'typed', booking_id, booked_ts::date, landed_at FROM t_appointments
    UNION ALL SELECT 'ads_spend', 'typed', campaign, dt, landed_at FROM t_spend
    UNION ALL SELECT feed, 'csv', nullif(trim(f[1], ' '), ''), event_time::date, landed_at
        FROM read_lines WHERE reason IS NULL
),
records AS (
    SELECT feed, route,
        [first(lag ORDER BY landed_at, lag), last(lag ORDER BY landed_at, lag)] AS lags
    FROM (SELECT *, greatest(landed_at::date - day, 0)::int AS lag FROM deliveries)
    WHERE id IS NOT NULL AND day IS NOT NULL
    GROUP BY feed, route, id, if(feed = 'ads_spend', day, NULL)
)
SELECT feed, route, days_late,
    count(*) FILTER (is_first) AS first_landings, count(*) FILTER (NOT is_first) AS last_landings,
    sum(first_landings) OVER so_far / sum(first_landings) OVER whole AS landed_share,
    sum(last_landings) OVER so_far / sum(last_landings) OVER whole AS final_share
FROM (SELECT feed, route, unnest(lags) AS days_late, unnest([true, false]) AS is_first FROM records)
GROUP BY feed, route, days_late
WINDOW whole AS (PARTITION BY feed, route), so_far AS (PARTITION BY feed, route ORDER BY days_late)
