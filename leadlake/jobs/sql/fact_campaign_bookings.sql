WITH touches AS (
    SELECT *, dense_rank() OVER (ORDER BY campaign)::int AS sk
    FROM t_leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL AND campaign IS NOT NULL
)
SELECT booking_id, b.lead_id, booked_ts, revenue, created_at AS touched_at, campaign,
    sk AS campaign_sk
FROM bookings b LEFT JOIN touches t ON t.lead_id = b.lead_id AND created_at <= booked_ts
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY created_at DESC, campaign) = 1
