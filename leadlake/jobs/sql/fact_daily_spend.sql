SELECT dt, sum(spend) AS total_spend, count(DISTINCT nullif(campaign, '')) AS campaign_count
FROM ads_spend WHERE spend > 0 GROUP BY dt
