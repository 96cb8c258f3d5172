WITH won AS (
    SELECT campaign, count(DISTINCT l.lead_id) AS people, count(booking_id) AS done,
        sum(revenue) AS earned
    FROM first_touches l LEFT JOIN bookings b ON b.lead_id = l.lead_id AND status = 'done'
    WHERE campaign IS NOT NULL GROUP BY campaign
),
paid AS (SELECT campaign, sum(spend) AS spent FROM current_spend GROUP BY campaign)
SELECT campaign, coalesce(spent, 0) AS total_spend, coalesce(people, 0) AS leads,
    coalesce(done, 0) AS bookings, coalesce(earned, 0) AS revenue,
    total_spend / people AS cost_per_lead,
    CASE WHEN spent >= 0.005 THEN revenue / spent END AS return_on_spend
FROM won FULL JOIN paid USING (campaign)
