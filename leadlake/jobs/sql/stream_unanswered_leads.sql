SELECT lead_id, count(DISTINCT msg_ts) AS open_questions, min(msg_ts) AS waiting_since, last_agent_ts
FROM (
    SELECT *, max(msg_ts) FILTER (from_side = 'agent') OVER (PARTITION BY lead_id) AS last_agent_ts
    FROM t_messages WHERE lead_id IS NOT NULL AND msg_ts IS NOT NULL
)
WHERE from_side = 'lead' AND (last_agent_ts IS NULL OR msg_ts > last_agent_ts)
GROUP BY ALL
