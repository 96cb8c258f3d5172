SELECT week_start, channel,
    row_number() OVER (chart ORDER BY people DESC, campaign)::int AS rank_no,
    campaign, people AS leads, people / sum(people) OVER chart AS share
FROM (
    SELECT date_trunc('week', created_at)::date AS week_start, lower(channel) AS channel, campaign,
        count(DISTINCT lead_id) AS people
    FROM t_leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL AND campaign IS NOT NULL
    GROUP BY ALL
)
WINDOW chart AS (PARTITION BY week_start, channel)
QUALIFY rank_no <= 10
