SELECT feed, event_date, year(event_date)::int AS y, month(event_date)::int AS m,
    day(event_date)::int AS d, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT feed, amount, coalesce(
        event_time,
        CASE WHEN feed <> 'ads_spend'
              AND regexp_full_match(f[time_at], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d')
             THEN try_cast(f[time_at] AS timestamptz) END)::date AS event_date
    FROM read_lines
)
GROUP BY feed, event_date
