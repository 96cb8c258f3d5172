WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign) AS size
    FROM (SELECT DISTINCT lead_id, campaign FROM t_leads)
    WHERE lead_id IS NOT NULL AND campaign IS NOT NULL
)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(*) AS shared_leads,
    a.size AS leads_a, b.size AS leads_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.lead_id = b.lead_id AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.size, b.size
