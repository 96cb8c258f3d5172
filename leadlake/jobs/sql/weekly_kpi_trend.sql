WITH weeks AS (
    SELECT service, date_trunc('week', booked_ts)::date AS week_start, count(*) AS bookings,
        coalesce(sum(revenue), 0) AS revenue
    FROM bookings WHERE status = 'done' GROUP BY ALL
)
SELECT w.*, coalesce(p.revenue, 0) AS previous_revenue,
    sum(w.revenue) OVER (PARTITION BY w.service ORDER BY w.week_start) AS running_revenue
FROM weeks w
LEFT JOIN weeks p ON p.service IS NOT DISTINCT FROM w.service AND p.week_start = w.week_start - 7
