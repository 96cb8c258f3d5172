SELECT 'dim_campaign' AS table_name, campaign, rank() OVER (ORDER BY campaign)::int AS sk,
    NULL::date AS dt, NULL::text AS channel, NULL::text AS from_side
FROM leads WHERE length(campaign) > 0 GROUP BY campaign
UNION ALL BY NAME
SELECT 'fact_daily_bookings' AS table_name, booked_ts::date AS dt, count(*) AS total_bookings,
    sum(revenue) AS total_revenue
FROM appointments GROUP BY ALL
UNION ALL BY NAME
SELECT 'fact_channel_messages' AS table_name, msg_ts::date AS dt, channel, from_side,
    count(*) AS total_messages
FROM messages GROUP BY ALL
