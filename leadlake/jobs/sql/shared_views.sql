-- Views that the statements in this folder share. They expect the time zone UTC.
WITH RECURSIVE

-- CSV lines, split into fields with and without regard to quotes.
all_lines AS (
    SELECT 'leads' AS feed, * FROM leads_csv
    UNION ALL SELECT 'messages', * FROM messages_csv
    UNION ALL SELECT 'appointments', * FROM appointments_csv
    UNION ALL SELECT 'ads_spend', * FROM ads_spend_csv
),
feeds (feed, field_count, time_at, amount_at) AS (
    VALUES ('leads', 5, 2, NULL), ('messages', 5, 4, NULL),
           ('appointments', 6, 3, 6), ('ads_spend', 3, 2, 3)
),
split_lines AS (
    SELECT *,
        [nullif(if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x), '')
         FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f,
        [nullif(x, '') FOR x IN string_split(line, ',')] AS plain
    FROM all_lines JOIN feeds USING (feed)
    WHERE line_no <> 1 AND line <> ''
),
read_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[time_at],
                 '\d{4}-\d\d-\d\d' || if(feed = 'ads_spend', '', 'T([01]\d|2[0-3]):\d\d:[0-5]\dZ'))
             THEN try_cast(f[time_at] AS timestamptz) END AS event_time,
        CASE WHEN regexp_full_match(f[amount_at], '-?\d+(\.\d+)?')
             THEN f[amount_at]::double END AS amount,
        CASE WHEN len(f) <> field_count THEN 'field_count'
             WHEN f[time_at] IS NOT NULL AND event_time IS NULL THEN 'bad_time'
             WHEN f[amount_at] IS NOT NULL AND amount IS NULL THEN 'bad_number' END AS reason
    FROM split_lines
),
delimited AS (
    SELECT feed, plain,
        try_cast(regexp_extract(plain[time_at], '^\d{4}-\d\d-\d\d') AS date) AS dt,
        CASE WHEN regexp_full_match(plain[amount_at], '-?\d+(\.\d+)?')
             THEN plain[amount_at]::double END AS amount
    FROM split_lines
),

-- The cleaned source layer: of all lines (load 'all'), and of those before and from 2026 on.
loadable AS (
    SELECT feed, event_time, amount, event_time::date AS event_date,
        [nullif(trim(x, ' '), '') FOR x IN f] AS c,
        unnest(['all', if(landed_at < TIMESTAMPTZ '2026-01-01', 'early', 'late')]) AS load
    FROM read_lines WHERE reason IS NULL AND event_time IS NOT NULL
),
loads AS (
    SELECT *, year(event_date)::int AS y, month(event_date)::int AS m, day(event_date)::int AS d,
        CASE feed WHEN 'leads' THEN [lower(c[3]), coalesce(c[4], 'Unknown'), c[5]]
                  WHEN 'messages' THEN [c[2], lower(c[3]), c[5]]
                  WHEN 'appointments' THEN [c[2], c[4], c[5]] END AS t
    FROM loadable
    QUALIFY row_number() OVER (
        PARTITION BY load, feed, c[1], if(feed = 'ads_spend', event_date, NULL)
        ORDER BY event_time, t[1], t[2], t[3], amount) = 1
),
loaded AS (SELECT * FROM loads WHERE load = 'all'),
appended AS (
    SELECT 1 AS run_no, * FROM loads WHERE load = 'early'
    UNION ALL
    SELECT 2, * FROM loaded l
    WHERE event_time > ALL (SELECT event_time FROM loads WHERE load = 'early' AND feed = l.feed)
),

-- Typed deliveries: all in one view, then trimmed, then one row per record.
all_rows AS (
    SELECT 'leads' AS feed, created_at AS event_time, NULL::double AS amount, landed_at FROM leads
    UNION ALL SELECT 'messages', msg_ts, NULL, landed_at FROM messages
    UNION ALL SELECT 'appointments', booked_ts, revenue, landed_at FROM appointments
    UNION ALL SELECT 'ads_spend', dt::timestamptz, spend, landed_at FROM ads_spend
),
t_leads AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (created_at, landed_at)), ' '), ''), created_at, landed_at
    FROM leads
),
t_messages AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (msg_ts, landed_at)), ' '), ''), msg_ts, landed_at
    FROM messages
),
t_appointments AS (
    SELECT nullif(trim(COLUMNS(* EXCLUDE (booked_ts, revenue, landed_at)), ' '), ''),
        booked_ts, revenue, landed_at
    FROM appointments
),
t_spend AS (SELECT nullif(trim(campaign, ' '), '') AS campaign, dt, spend, landed_at FROM ads_spend),
first_touches AS (
    SELECT * FROM t_leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY lead_id ORDER BY created_at, channel, source, campaign) = 1
),
unique_messages AS (
    SELECT * FROM t_messages WHERE msg_id IS NOT NULL AND msg_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY msg_ts, lead_id, channel, from_side) = 1
),
bookings AS (
    SELECT * FROM t_appointments WHERE booking_id IS NOT NULL AND booked_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id
        ORDER BY landed_at DESC, lead_id, booked_ts, status, service, revenue) = 1
),
current_spend AS (
    SELECT * FROM t_spend WHERE campaign IS NOT NULL AND dt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY campaign, dt ORDER BY landed_at DESC, spend) = 1
)
