SELECT CASE feed WHEN 'leads' THEN 'f_interactions' WHEN 'messages' THEN 'f_messages'
                 WHEN 'appointments' THEN 'f_bookings' ELSE 'f_ad_spend' END AS table_name,
    event_time::date AS dt, count(*) AS row_count, sum(amount) AS amount
FROM all_rows WHERE feed <> 'ads_spend' OR amount > 0 GROUP BY ALL
UNION ALL
SELECT 'd_campaign', NULL, count(DISTINCT campaign), NULL
FROM leads WHERE campaign <> '' HAVING count(*) > 0
