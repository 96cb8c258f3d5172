SELECT 'dim_campaign' AS table_name, t[3] AS campaign, rank() OVER (ORDER BY t[3])::int AS sk,
    NULL::date AS dt, NULL::text AS channel, NULL::text AS from_side
FROM loaded WHERE feed = 'leads' AND t[3] IS NOT NULL GROUP BY t[3]
UNION ALL BY NAME
SELECT 'fact_daily_bookings' AS table_name, event_date AS dt, count(*) AS total_bookings,
    sum(amount) AS total_revenue
FROM loaded WHERE feed = 'appointments' GROUP BY ALL
UNION ALL BY NAME
SELECT 'fact_channel_messages' AS table_name, event_date AS dt, t[2] AS channel, t[3] AS from_side,
    count(*) AS total_messages
FROM loaded WHERE feed = 'messages' GROUP BY ALL
