WITH wasted AS (
    SELECT * FROM current_spend s WHERE spend > 0
    AND NOT EXISTS (FROM t_leads WHERE campaign = s.campaign AND created_at::date = s.dt)
),
starts AS (
    SELECT campaign, dt AS first_date FROM wasted w
    WHERE NOT EXISTS (FROM wasted WHERE campaign = w.campaign AND dt = w.dt - 1)
)
SELECT w.campaign, first_date, max(dt) AS last_date, count(*)::int AS day_count,
    sum(spend) AS wasted_spend
FROM wasted w ASOF JOIN starts s ON w.campaign = s.campaign AND w.dt >= s.first_date
GROUP BY ALL HAVING count(*) >= 3
