WITH fields (feed, names) AS (
    VALUES ('leads', ['lead_id', 'created_at', 'channel', 'source', 'campaign']),
        ('messages', ['msg_id', 'lead_id', 'channel', 'msg_ts', 'from_side']),
        ('appointments', ['booking_id', 'lead_id', 'booked_ts', 'status', 'service', 'revenue']),
        ('ads_spend', ['campaign', 'dt', 'spend'])
)
SELECT feed || '_csv' AS table_name, column_name, i::int AS ordinal,
    if(column_name = 'spend', 'double', 'string') AS data_type, count(plain) AS row_count,
    if(column_name = 'spend', count(amount), count(plain[i])) AS filled_count,
    if(column_name = 'spend', count(DISTINCT amount), count(DISTINCT plain[i])) AS distinct_count,
    if(column_name = 'spend', NULL, coalesce(sum(length(plain[i])), 0))::bigint AS total_chars
FROM (SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1) AS i FROM fields)
LEFT JOIN delimited USING (feed)
GROUP BY feed, column_name, i
