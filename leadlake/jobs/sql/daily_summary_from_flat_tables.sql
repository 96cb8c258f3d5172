SELECT s.*,
    (SELECT count(*) FROM leads WHERE created_at::date = s.dt AND campaign = s.campaign) AS leads,
    (SELECT count(*) FROM messages WHERE msg_ts::date = s.dt) AS messages
FROM (SELECT dt, campaign, sum(spend) AS total_spend FROM ads_spend GROUP BY ALL) s
