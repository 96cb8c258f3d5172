SELECT s.*,
    (SELECT count(*) FROM delimited
     WHERE feed = 'leads' AND dt = s.dt AND plain[5] = s.campaign) AS leads,
    (SELECT count(*) FROM delimited WHERE feed = 'messages' AND dt = s.dt) AS messages
FROM (
    SELECT dt, plain[1] AS campaign, sum(amount) AS total_spend
    FROM delimited WHERE feed = 'ads_spend' GROUP BY ALL
) s
