WITH gaps AS (
    SELECT campaign, dt + 1 AS first_date,
        lead(dt) OVER (PARTITION BY campaign ORDER BY dt) - 1 AS last_date
    FROM current_spend QUALIFY first_date <= last_date
)
SELECT *, (last_date - first_date + 1)::int AS day_count,
    (SELECT count(*) FROM t_leads l
     WHERE l.campaign = g.campaign AND created_at::date BETWEEN first_date AND last_date
    ) AS unreported_touches
FROM gaps g
