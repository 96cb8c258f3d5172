SELECT campaign, rank() OVER (ORDER BY campaign)::int AS sk
FROM leads WHERE length(campaign) > 0 GROUP BY campaign
