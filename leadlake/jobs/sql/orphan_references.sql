SELECT feed, missing_value, count(*) AS row_count, min(landed_at) AS first_landed
FROM (
    SELECT 'messages' AS feed, lead_id AS missing_value, landed_at
    FROM t_messages ANTI JOIN t_leads USING (lead_id)
    UNION ALL
    SELECT 'appointments', lead_id, landed_at FROM t_appointments ANTI JOIN t_leads USING (lead_id)
    UNION ALL SELECT 'ads_spend', campaign, landed_at FROM t_spend ANTI JOIN t_leads USING (campaign)
    UNION ALL SELECT 'leads', campaign, landed_at FROM t_leads ANTI JOIN t_spend USING (campaign)
)
WHERE missing_value IS NOT NULL GROUP BY ALL
