SELECT c[1] AS campaign, event_date AS dt, amount AS spend, event_date, y, m, d
FROM loaded WHERE feed = 'ads_spend'
