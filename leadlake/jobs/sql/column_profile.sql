WITH cells AS (
    SELECT 'leads' AS feed, column_name, v
    FROM leads UNPIVOT INCLUDE NULLS (v FOR column_name IN (lead_id, channel, source, campaign))
    UNION ALL SELECT 'messages', column_name, v
    FROM messages UNPIVOT INCLUDE NULLS (v FOR column_name IN (msg_id, lead_id, channel, from_side))
    UNION ALL SELECT 'appointments', column_name, v
    FROM appointments
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (booking_id, lead_id, status, service))
    UNION ALL SELECT 'ads_spend', 'campaign', campaign FROM ads_spend
),
text_columns AS (
    SELECT feed, unnest(names) AS column_name
    FROM (VALUES ('leads', ['lead_id', 'channel', 'source', 'campaign']),
                 ('messages', ['msg_id', 'lead_id', 'channel', 'from_side']),
                 ('appointments', ['booking_id', 'lead_id', 'status', 'service']),
                 ('ads_spend', ['campaign'])) t (feed, names)
)
SELECT feed, column_name, count(frequency) AS row_count,
    count(frequency) FILTER (v IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(v, ' *')) AS blank_count,
    count(*) FILTER ((v LIKE ' %' OR v LIKE '% ') AND NOT regexp_full_match(v, ' *')) AS padded_count,
    count(DISTINCT v) AS distinct_count,
    max(length(v))::int AS max_length,
    first(v ORDER BY frequency DESC, v) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM (SELECT *, count(v) OVER (PARTITION BY feed, column_name, v) AS frequency FROM cells)
RIGHT JOIN text_columns USING (feed, column_name)
GROUP BY ALL
