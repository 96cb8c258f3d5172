SELECT campaign, count(*) AS day_count, regr_slope(y, ln(spend)) AS elasticity,
    regr_intercept(y, ln(spend)) AS intercept
FROM (
    SELECT *, (SELECT ln(1 + count(DISTINCT lead_id)) FROM t_leads
               WHERE campaign = s.campaign AND created_at::date = s.dt) AS y
    FROM current_spend s WHERE spend > 0
)
GROUP BY campaign HAVING count(*) >= 10 AND count(DISTINCT spend) >= 2
