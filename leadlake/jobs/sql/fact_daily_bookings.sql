SELECT booked_ts::date AS dt, count(*) AS total_bookings, sum(revenue) AS total_revenue
FROM appointments GROUP BY ALL
