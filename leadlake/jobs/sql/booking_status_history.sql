WITH exports AS (
    SELECT booking_id, landed_at, min(status) AS status
    FROM t_appointments WHERE booking_id IS NOT NULL AND status IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM exports
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY booking_id ORDER BY landed_at)
)
SELECT booking_id, (row_number() OVER w)::int AS version_no, status, landed_at AS valid_from,
    lead(landed_at) OVER w AS valid_to, lead(landed_at) OVER w IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY booking_id ORDER BY landed_at)
