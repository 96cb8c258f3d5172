SELECT *, spend_7d / nullif(leads_7d, 0) AS cost_per_lead
FROM (
    SELECT campaign, dt,
        (SELECT coalesce(sum(spend), 0) FROM current_spend
         WHERE campaign = s.campaign AND dt BETWEEN s.dt - 6 AND s.dt) AS spend_7d,
        (SELECT count(DISTINCT lead_id) FROM t_leads
         WHERE campaign = s.campaign AND created_at::date BETWEEN s.dt - 6 AND s.dt) AS leads_7d
    FROM current_spend s
)
