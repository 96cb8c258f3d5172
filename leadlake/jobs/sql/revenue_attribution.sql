SELECT campaign, sum(if(place = 1, revenue, 0)) AS first_touch,
    sum(if(place = places, revenue, 0)) AS last_touch, sum(revenue / places) AS linear
FROM (
    SELECT campaign, revenue,
        row_number() OVER (PARTITION BY booking_id ORDER BY created_at, campaign) AS place,
        count(*) OVER (PARTITION BY booking_id) AS places
    FROM bookings b
    LEFT JOIN (SELECT DISTINCT lead_id, created_at, campaign FROM t_leads) t
        ON t.lead_id = b.lead_id AND campaign IS NOT NULL
        AND created_at BETWEEN booked_ts - INTERVAL 720 HOURS AND booked_ts
    WHERE status = 'done' AND revenue > 0
)
GROUP BY campaign
