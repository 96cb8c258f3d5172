SELECT campaign, time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(6 * step) AS window_start,
    window_start + INTERVAL 24 HOURS AS window_end, count(*) AS touches
FROM (SELECT DISTINCT lead_id, created_at, campaign FROM t_leads), range(4) r (step)
WHERE lead_id IS NOT NULL AND created_at IS NOT NULL AND campaign IS NOT NULL
GROUP BY campaign, window_start
