WITH people AS (
    SELECT date_trunc('week', created_at)::date AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size,
        (SELECT date_diff('second', created_at, min(booked_ts)) // (168 * 3600) FROM t_appointments
         WHERE lead_id = l.lead_id AND booked_ts >= created_at)::int AS week_no
    FROM first_touches l
)
SELECT cohort_week, week_no, cohort_size, count(*) AS converted,
    sum(count(*)) OVER (PARTITION BY cohort_week ORDER BY week_no) / cohort_size AS cumulative_rate
FROM people WHERE week_no IS NOT NULL GROUP BY cohort_week, week_no, cohort_size
