SELECT campaign, count(*) AS leads,
    count(*) FILTER (lead_id IN (SELECT lead_id FROM t_messages)) AS messaged,
    count(*) FILTER (has_booked) AS booked,
    count(*) FILTER (lead_id IN (SELECT lead_id FROM t_appointments WHERE status = 'done'))
        AS completed,
    count(*) FILTER (has_booked) / count(*) AS booking_rate
FROM (SELECT *, lead_id IN (SELECT lead_id FROM t_appointments) AS has_booked FROM first_touches)
GROUP BY campaign
