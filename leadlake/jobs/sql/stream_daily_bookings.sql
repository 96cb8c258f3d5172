SELECT booked_ts::date AS dt, count(*) AS total_bookings,
    count(*) FILTER (status = 'done') AS done_bookings, sum(revenue) AS total_revenue
FROM bookings GROUP BY ALL
