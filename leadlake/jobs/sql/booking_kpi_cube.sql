SELECT grouping(month_start, service, status)::int AS total_level, month_start, service, status,
    count(*) AS bookings, count(DISTINCT lead_id) AS customers, sum(revenue) AS revenue
FROM (SELECT *, date_trunc('month', booked_ts)::date AS month_start FROM bookings)
GROUP BY CUBE (month_start, service, status) HAVING count(*) > 0
