SELECT campaign, row_number() OVER (ORDER BY first_load, campaign)::int AS sk, first_load
FROM (
    SELECT campaign, date_trunc('month', min(landed_at))::date AS first_load
    FROM leads WHERE length(campaign) > 0 GROUP BY campaign
)
