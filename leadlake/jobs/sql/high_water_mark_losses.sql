WITH timed AS (SELECT *, landed_at::date AS landing_date FROM all_rows WHERE event_time IS NOT NULL),
marks AS (
    SELECT *, (SELECT max(event_time) FROM timed
               WHERE feed = d.feed AND landing_date < d.landing_date) AS high_water_mark
    FROM (SELECT DISTINCT feed, landing_date FROM timed) d
)
SELECT feed, landing_date, high_water_mark, count(*) AS landed_rows,
    count(*) FILTER (event_time <= high_water_mark) AS skipped_rows,
    max(landing_date - event_time::date)::int AS max_days_late
FROM timed JOIN marks USING (feed, landing_date) GROUP BY ALL
