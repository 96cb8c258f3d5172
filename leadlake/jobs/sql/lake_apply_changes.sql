SELECT 'dim_campaign' AS table_name, campaign, rank() OVER (ORDER BY campaign)::int AS sk,
    NULL::date AS dt, NULL::text AS channel, NULL::text AS from_side
FROM (
    SELECT * FROM t_leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lead_id ORDER BY created_at, lower(channel), source, campaign) = 1)
WHERE campaign IS NOT NULL GROUP BY campaign
UNION ALL BY NAME
SELECT 'fact_daily_bookings' AS table_name, booked_ts::date AS dt, count(*) AS total_bookings,
    sum(revenue) AS total_revenue
FROM bookings GROUP BY ALL
UNION ALL BY NAME
SELECT 'fact_channel_messages' AS table_name, msg_ts::date AS dt, lower(channel) AS channel,
    from_side, count(*) AS total_messages
FROM (
    SELECT * FROM t_messages WHERE msg_id IS NOT NULL AND msg_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY msg_id ORDER BY landed_at, lead_id, lower(channel), msg_ts, from_side) = 1)
GROUP BY ALL
UNION ALL BY NAME
SELECT 'fact_daily_spend' AS table_name, dt, sum(spend) AS total_spend, count(*) AS campaign_count
FROM current_spend WHERE spend > 0 GROUP BY ALL
