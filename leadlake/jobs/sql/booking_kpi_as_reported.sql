WITH exports AS (SELECT * FROM t_appointments WHERE booking_id IS NOT NULL AND booked_ts IS NOT NULL),
reports AS (
    SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::date + 7 AS report_date
    FROM (SELECT date_trunc('week', landed_at::date)::timestamp AS monday FROM exports)
),
seen AS (
    SELECT report_date, booked_ts::date AS dt, booking_id, revenue
    FROM reports JOIN exports ON landed_at::date < report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, booking_id
        ORDER BY landed_at DESC, lead_id, booked_ts, status, service, revenue) = 1
),
seen_before AS (
    SELECT * REPLACE (report_date + 7 AS report_date) FROM seen
    WHERE report_date < (SELECT max(report_date) FROM reports)
)
SELECT report_date, dt, count(s.booking_id) AS total_bookings, sum(s.revenue) AS total_revenue,
    count(*) FILTER (b.booking_id IS NULL) AS added_bookings,
    count(*) FILTER (s.booking_id IS NULL) AS removed_bookings,
    count(*) FILTER (s.booking_id = b.booking_id AND s.revenue IS DISTINCT FROM b.revenue)
        AS revised_bookings
FROM seen s FULL JOIN seen_before b USING (report_date, dt, booking_id)
GROUP BY ALL
