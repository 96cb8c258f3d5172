SELECT dt, campaign, coalesce(sum(spend), 0) AS total_spend, count(is_lead) AS leads,
    count(is_message) AS messages
FROM (
    SELECT dt, campaign, spend FROM current_spend
    UNION ALL BY NAME SELECT created_at::date AS dt, campaign, 1 AS is_lead FROM first_touches
    UNION ALL BY NAME SELECT msg_ts::date AS dt, campaign, 1 AS is_message
    FROM unique_messages LEFT JOIN first_touches USING (lead_id)
)
GROUP BY dt, campaign
