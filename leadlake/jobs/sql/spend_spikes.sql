SELECT s.campaign, s.dt, s.spend, median(h.spend) AS baseline, count(*)::int AS history_days
FROM current_spend s
JOIN current_spend h ON h.campaign = s.campaign AND h.dt BETWEEN s.dt - 14 AND s.dt - 1
WHERE s.spend > 0 AND h.spend > 0
GROUP BY s.campaign, s.dt, s.spend
HAVING history_days >= 7 AND s.spend - 3 * baseline > 0.001
